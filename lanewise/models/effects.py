"""Estimate the effects of carrier, lane and service level on OTIF, each controlling for the others.

This is an additive model with a ridge penalty. The fit uses only counts per *cell*, a combination of the
three factors, so the legs are read once. The normal equations are solved with the Chronopoulos-Gear variant
of conjugate gradients, which computes both inner products in one pass. Each iteration is a single Spark job
that scans the cells and writes one row per level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lanewise.functions.otif import lane_name
from lanewise.operators import status
from lanewise.operators.frames import aggregate, union_by_name, with_columns
from lanewise.operators.sizes import is_small
from lanewise.operators.skew import Salt
from lanewise.schema import SHIPMENT_LINES
from lanewise.sources.folders import Materializer
from lanewise.sources.records import Records

FACTORS = ("carrier", "lane", "service")
LEVEL_KEY = ["factor", "level"]

# Ridge penalty: each observation adds this multiple of its squared effects to the loss. This makes
# the solution unique and shrinks the error by at least a constant factor per iteration.
PENALTY = 0.1

# The fit has converged once every effect is within this distance of the solution.
TOLERANCE = 1e-10


def estimate_otif_effects(records: Records, materialize: Materializer) -> DataFrame:
    """Return the leg count, raw OTIF rate and rate adjusted for the other factors, per factor and level.

    ``materialize`` comes from ``scratch_tables``, and the result must be used within that context.
    """
    legs = status.join_orders(
        status.compute_shipped_leg_status(records), records, SHIPMENT_LINES
    )
    keys = [
        F.expr("carrier_code AS carrier"),
        lane_name().alias("lane"),
        F.expr("service_level_code AS service"),
    ]
    cells = materialize(
        aggregate(legs, keys, legs="count(*)", otif_legs="sum(is_otif)")
    )
    mean = cells.selectExpr("coalesce(sum(otif_legs) / sum(legs), 0)").first()[0]
    levels = aggregate(
        _explode_levels(cells),
        LEVEL_KEY,
        observations="sum(legs)",
        otif_legs="sum(otif_legs)",
    )
    zeros = dict.fromkeys(["effect", "step", "step_image"], "0D")
    initial_state = with_columns(
        levels, residual=f"otif_legs - observations * {mean!r}D", **zeros
    )
    return _solve_effects(cells, materialize(initial_state), materialize).selectExpr(
        *LEVEL_KEY,
        "observations",
        "otif_legs / observations AS raw_rate",
        f"effect + {mean!r}D AS adjusted_rate",
    )


def _solve_effects(
    cells: DataFrame, levels: DataFrame, materialize: Materializer
) -> DataFrame:
    """Solve for each level's ``effect`` with preconditioned conjugate gradients.

    ``pull`` is the preconditioned residual (residual per observation), which puts large and small levels on
    the same scale. ``step`` is the search direction, and ``*_image`` columns hold products with the system matrix.
    """
    salts = dict(
        zip(
            FACTORS,
            Salt.measure_each(cells, [[factor] for factor in FACTORS], FACTORS),
            strict=True,
        )
    )
    previous_norm, alpha = float("inf"), 1.0
    while True:
        metrics = Observation()
        inner_products = [
            "coalesce(sum(pull * residual), 0D) AS norm",
            "sum(pull * pull_image) AS curvature",
        ]
        with_matvec = _with_residual_matvec(
            with_columns(levels, pull="residual / observations"), cells, salts
        )
        levels = materialize(with_matvec.observe(metrics, *map(F.expr, inner_products)))
        norm = metrics.get["norm"]
        if norm <= (TOLERANCE * PENALTY) ** 2:
            return levels
        beta = norm / previous_norm
        previous_norm = norm
        alpha = norm / (metrics.get["curvature"] - beta * norm / alpha)
        direction_update = {
            "step": f"pull + {beta!r}D * step",
            "step_image": f"pull_image + {beta!r}D * step_image",
        }
        solution_update = {
            "effect": f"effect + {alpha!r}D * step",
            "residual": f"residual - {alpha!r}D * step_image",
        }
        levels = with_columns(
            with_columns(levels, **direction_update), **solution_update
        ).drop("pull_image")


def _with_residual_matvec(
    levels: DataFrame, cells: DataFrame, salts: dict[str, Salt]
) -> DataFrame:
    for factor, salt in salts.items():
        residuals = levels.where(F.col("factor") == factor).selectExpr(
            f"level AS {factor}", f"pull AS {factor}_pull"
        )
        cells = (
            cells.join(F.broadcast(residuals), factor)
            if is_small(residuals)
            else salt.join(cells, residuals)
        )
    contributions = with_columns(
        cells, share=f"legs * ({' + '.join(f'{factor}_pull' for factor in FACTORS)})"
    )
    return aggregate(
        union_by_name(
            [levels, _explode_levels(contributions).select(*LEVEL_KEY, "share")]
        ),
        LEVEL_KEY,
        **{name: f"max({name})" for name in levels.columns if name not in LEVEL_KEY},
        pull_image=f"sum(share) + {PENALTY}D * max(residual)",
    )


def _explode_levels(cells: DataFrame) -> DataFrame:
    """Unpivot each cell into three ``(factor, level)`` rows, one per factor."""
    stack_args = ", ".join(f"'{factor}', {factor}" for factor in FACTORS)
    return cells.selectExpr(
        "*", f"stack({len(FACTORS)}, {stack_args}) AS (factor, level)"
    )
