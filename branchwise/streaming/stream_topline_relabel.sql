SELECT * FROM corrected_labels
