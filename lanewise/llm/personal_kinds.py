"""Recognizers for each kind of personal data (PII): candidate patterns, validators and context cues.

The patterns never backtrack over a run of characters, so they run in linear time and constant stack space.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = """
    Alice Ana Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elena Elizabeth
    Emily Emma François Hans Isabel James Jane Javier Jean Jennifer John Jorge José Joseph Juan Julia Jürgen
    Klaus Laura Linda Louis Lucía Luis Lukas Manuel Maria María Marie Mark Mary Michael Michel Monika Nathalie
    Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William
"""
SURNAMES = """
    Anderson Becker Bernard Brown Davis Dubois Dupont Durand Fernández Fischer García Garcia Gómez González
    Hoffmann Jackson Johnson Jones Laurent Lefebvre Leroy López Martin Martínez Meyer Miller Moore Moreau Müller
    Pérez Petit Rodríguez Sánchez Schmidt Schneider Schulz Smith Taylor Thompson Wagner Weber Williams Wilson
"""

# Common top-level domains, IBAN country codes and issuer prefixes of the major card networks.
DOMAINS = "com org net edu gov info io uk de fr es eu ch at ca"
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
CARD_ISSUERS = "4 5[1-5] 2[2-7] 3[47] 35 6011 65"

# Context words indicating that the following number or name does not refer to a person.
NON_PII_CUES = "version build release isbn order invoice serial sku tracking commit sha md5 checksum section hotel"


def regex_alternation(words: str) -> str:
    """Build a regex that matches any of the whitespace-separated words or subpatterns."""
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), weight_digit),
        F.lit(0),
        lambda a, b: a + b,
    )
    return F.length(_extract_digits(value)).between(13, 19) & (total % 10 == 0)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


@dataclass(frozen=True)
class PatternRecognizer:
    """Defines candidate spans of one ``kind``: matches of ``pattern`` in texts that pass the ``needs`` prefilter.

    The ``check`` validator and the gazetteer patterns ``opens`` (prefix) and ``closes`` (suffix) vote positive
    or negative. The ``layout`` pattern votes positive or abstains. ``cues`` are context words that may precede
    the span. If ``base`` is set, a match that passes ``check`` is always PII, regardless of the votes.
    """

    kind: str
    pattern: str
    cues: str
    needs: str | None = "[0-9]"
    check: Callable[[Column], Column] | None = None
    layout: str | None = None
    opens: str | None = None
    closes: str | None = None
    base: bool = False


EMAIL_CUES = "e-?mail mail contact write courriel kontakt correo"
IP_CUES = "ip ipv4 ipv6 address host client server"
PHONE_CUES = (
    "phone tel telephone mobile cell fax call téléphone telefon handy teléfono móvil"
)

FINDERS = [
    PatternRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        EMAIL_CUES,
        needs="@",
        check=lambda value: value.isNotNull(),
        closes=rf"\.{regex_alternation(DOMAINS)}",
        base=True,
    ),
    PatternRecognizer(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        EMAIL_CUES,
        needs=r"[\[(]at",
        check=lambda value: value.rlike("[A-Za-z]{2}$"),
        closes=rf"\b{regex_alternation(DOMAINS)}",
    ),
    PatternRecognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        IP_CUES,
        check=_has_valid_octets,
        base=True,
    ),
    PatternRecognizer(
        "ip",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])",
        IP_CUES,
        check=lambda value: value.rlike("::|(?:[^:]++:){7}"),
        layout=r"^[23]\p{XDigit}{3}:",
    ),
    PatternRecognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        "card visa mastercard amex credit debit carte karte kreditkarte tarjeta",
        check=_passes_luhn,
        layout="^[0-9]{4}(?:[ -][0-9]{4}){3}$",
        opens=regex_alternation(CARD_ISSUERS),
        base=True,
    ),
    PatternRecognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        PHONE_CUES,
        check=lambda value: F.length(_extract_digits(value)).between(9, 15),
        layout=r"^\+[0-9]{1,3}[ (-]",
        base=True,
    ),
    PatternRecognizer(
        "phone",
        r"(?<![\w+(])(?<![0-9)][ .-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{4}(?![ .-]?[0-9])",
        PHONE_CUES,
        check=lambda value: F.length(_extract_digits(value)).between(10, 11),
        layout=r"^(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}$",
    ),
    PatternRecognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?\b",
        "iban account compte konto cuenta",
        check=_passes_mod_97,
        opens=regex_alternation(IBAN_COUNTRIES),
    ),
    PatternRecognizer(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "ssn security taxpayer",
        check=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    PatternRecognizer(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        "token key secret password bearer passwort clave",
        layout="^(?:AKIA|AIza|gh[opsu]_|[sr]k_live_|xox[abp]-)",
    ),
    PatternRecognizer(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++ \p{Lu}\p{Ll}++(?! ?\p{Lu})",
        "mr mrs ms dr prof dear name signed monsieur madame herr frau señor señora",
        needs=None,
        opens=f"{regex_alternation(GIVEN_NAMES)} ",
        closes=f" {regex_alternation(SURNAMES)}",
    ),
]

KINDS = list(dict.fromkeys(recognizer.kind for recognizer in FINDERS))
BASE_KINDS = [recognizer.kind for recognizer in FINDERS if recognizer.base]
