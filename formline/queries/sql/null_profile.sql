UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM race_entries) ON COLUMNS(*) INTO NAME column_name VALUE "nulls"
