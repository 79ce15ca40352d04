SELECT * EXCLUDE (correction_id) FROM corrections_upsert
