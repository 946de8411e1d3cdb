-- uses: prior_days_history as history, labelled_inputs
SELECT * FROM labelled_inputs
