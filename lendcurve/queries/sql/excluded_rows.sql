SELECT * FROM validated_rows WHERE exclusion_reason IS NOT NULL
