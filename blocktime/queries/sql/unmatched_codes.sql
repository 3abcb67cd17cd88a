WITH unknown (code_role, code, fl_date) AS (
    SELECT 'carrier', carrier_code, fl_date FROM described_flights WHERE carrier_sk IS NULL
    UNION ALL SELECT 'origin', origin, fl_date FROM described_flights WHERE known_origin IS NULL
    UNION ALL SELECT 'dest', dest, fl_date FROM described_flights WHERE known_dest IS NULL
)
SELECT
    code_role, code, count(*) AS flights, count(*) / (SELECT count(*) FROM completed_flights) AS share,
    min(fl_date) AS first_date, max(fl_date) AS last_date
FROM unknown
GROUP BY code_role, code
