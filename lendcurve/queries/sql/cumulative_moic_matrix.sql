PIVOT (SELECT cohort, 'mob_' || months_on_book AS heading, cumulative_moic
       FROM moic_table WHERE cumulative_moic IS NOT NULL)
ON heading IN (mob_0, mob_1, mob_2, mob_3, mob_4, mob_5, mob_6, mob_7, mob_8, mob_9, mob_10,
               mob_11, mob_12, mob_13, mob_14, mob_15, mob_16, mob_17, mob_18, mob_19, mob_20,
               mob_21, mob_22, mob_23, mob_24)
USING max(cumulative_moic)
