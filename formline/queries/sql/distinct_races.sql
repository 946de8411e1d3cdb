-- uses: chronological_split
SELECT race_date, track_code, race_number FROM chronological_split
