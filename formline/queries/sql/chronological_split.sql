-- uses: named_entries
WITH races AS (
    SELECT race_date, track_code, race_number,
           row_number() OVER (ORDER BY race_date, track_code, race_number) AS race_ordinal,
           count(*) AS runners, count(*) OVER () AS n
    FROM named_entries
    WHERE keyed
    GROUP BY race_date, track_code, race_number
)
SELECT * EXCLUDE (n),
       CASE WHEN race_ordinal <= n - ceil(n / 10) THEN 'train'
            WHEN race_ordinal > n - ceil(ceil(n / 10) / 2) THEN 'eval'
            ELSE 'validation' END AS split
FROM races
