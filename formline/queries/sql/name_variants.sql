-- uses: named_entries
WITH spellings AS (
    SELECT 'horse' AS role, horse_name AS spelling, count(*) AS entries FROM named_entries GROUP BY ALL
    UNION ALL
    SELECT 'trainer', trainer_full_name, count(*) FROM named_entries GROUP BY ALL
), folded AS (
    SELECT role, spelling, trim(regexp_replace(lower(strip_accents(spelling)), ' +', ' ', 'g'), ' ') AS folded_name,
           entries
    FROM spellings
    WHERE spelling IS NOT NULL
)
SELECT *, first_value(spelling) OVER (PARTITION BY role, folded_name ORDER BY entries DESC, spelling) AS usual_spelling
FROM folded
QUALIFY count(*) OVER (PARTITION BY role, folded_name) > 1
