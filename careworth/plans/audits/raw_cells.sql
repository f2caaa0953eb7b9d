-- Every text cell of the five source tables. An empty table has one row without a row_no.
FROM (
    FROM (SELECT 'roster' AS dataset, 'hospital_roster' AS table_name)
    LEFT JOIN hospital_roster ON true
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset, table_name, row_no))))
UNION ALL
FROM (
    FROM (SELECT 'spending' AS dataset, 'spending_measures' AS table_name)
    LEFT JOIN spending_measures ON true
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset, table_name, row_no))))
UNION ALL
FROM (
    FROM (SELECT 'survey' AS dataset, 'survey_measures' AS table_name)
    LEFT JOIN survey_measures ON true
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset, table_name, row_no))))
UNION ALL
FROM (
    FROM (SELECT 'readmission' AS dataset, 'readmission_measures' AS table_name)
    LEFT JOIN readmission_measures ON true
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset, table_name, row_no))))
UNION ALL
FROM (
    FROM (SELECT 'infection' AS dataset, 'infection_measures' AS table_name)
    LEFT JOIN infection_measures ON true
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset, table_name, row_no))))
