-- uses: finish_labels
SELECT entry_id, split FROM finish_labels
