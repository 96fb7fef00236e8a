SELECT * EXCLUDE (reasons) FROM {judged_rows} WHERE reasons IS NULL
