WITH weeks AS (
    SELECT
        carrier_code,
        date_trunc('week', promised_delivery_date)::DATE AS week_start,
        count(*) AS order_lines,
        sum(is_otif)::BIGINT AS otif_lines,
        round(10000 * sum(is_otif) / count(*)) / 10000 AS otif_rate
    FROM due_lines JOIN (SELECT DISTINCT order_id, line_number, carrier_code FROM shipped_legs)
        USING (order_id, line_number)
    GROUP BY ALL
)
SELECT
    this.*,
    previous.otif_rate AS previous_rate,
    ['declining', 'flat', 'improving'][2 + sign(this.otif_rate - previous.otif_rate)] AS trend
FROM weeks this
LEFT JOIN weeks previous ON previous.carrier_code = this.carrier_code AND previous.week_start = this.week_start - 7
