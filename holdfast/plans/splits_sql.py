"""DuckDB SQL equivalents of the unshuffled fold jobs in :mod:`holdfast.plans.splits`."""

from holdfast.plans.common_sql import TRAINING_LABEL

FOLDS_CONTIGUOUS = "SELECT clientnum, (ntile(5) OVER (ORDER BY clientnum))::INT AS fold FROM card_customers"

FOLDS_STRATIFIED_ORDERED = f"""
WITH labelled AS (
    SELECT clientnum, {TRAINING_LABEL} AS attrition_binary,
           row_number() OVER (PARTITION BY attrition_binary ORDER BY clientnum) AS place,
           min(clientnum) OVER (PARTITION BY attrition_binary) AS first_of_label
    FROM card_customers),
dealt AS (
    SELECT attrition_binary, ((row_number() OVER (ORDER BY first_of_label) - 1) % 5 + 1)::INT AS fold FROM labelled),
seats AS (SELECT *, row_number() OVER (PARTITION BY attrition_binary ORDER BY fold) AS place FROM dealt)
SELECT clientnum, attrition_binary, fold FROM labelled JOIN seats USING (attrition_binary, place)"""
