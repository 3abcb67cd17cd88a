WITH versions AS (
    SELECT
        * REPLACE (
            strftime(make_timestamp(epoch_us(valid_from)), '%Y-%m-%d %H:%M:%S') AS valid_from,
            ifnull(strftime(make_timestamp(epoch_us(valid_to)), '%Y-%m-%d %H:%M:%S'), '9999-12-31 00:00:00') AS valid_to
        ),
        valid_to IS NULL AS is_current
    FROM snapshot_airports
)
SELECT md5(airport_code || '-' || valid_from) AS airport_sk, * FROM versions
