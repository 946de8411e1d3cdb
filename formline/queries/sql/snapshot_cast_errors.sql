-- uses: invalid_cells
SELECT * EXCLUDE (source) FROM invalid_cells WHERE source = 'snapshot'
