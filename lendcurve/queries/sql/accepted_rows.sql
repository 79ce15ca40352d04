SELECT * EXCLUDE (exclusion_reason) FROM validated_rows WHERE exclusion_reason IS NULL
