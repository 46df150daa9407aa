FROM $logged_scores JOIN split_members USING (patient_id) WHERE outcome_binary IN (0, 1) AND split_name = 'test'
