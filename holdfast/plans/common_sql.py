"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from collections.abc import Iterable

from holdfast.schema import ATTRIBUTES, CATEGORIES, MEASURES

TRAINING_LABEL = "coalesce(attrition_flag = 'Attrited Customer', false)::INT"
MAPPED_LABEL = "CASE attrition_flag WHEN 'Attrited Customer' THEN 1 WHEN 'Existing Customer' THEN 0 END"
ATTRIBUTE_LIST = ", ".join(ATTRIBUTES)


def number(column: str) -> str:
    """Cast the column to double, mapping NaN to null. Comparing with NaN is unreliable: Parquet statistics omit it."""
    return f"if(isnan({column}::DOUBLE), NULL, {column}::DOUBLE)"


def safe_log(value: str) -> str:
    """Return the natural logarithm, or null where it is undefined."""
    return f"ln(if({value} > 0, {value}, NULL))"


def to_utc(column: str) -> str:
    """Convert the column to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


def render_for_each(names: Iterable[str], template: str, separator: str = ", ") -> str:
    """Render ``template`` for each name, substituting the name for ``@``, and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def union_for_each(names: Iterable[str], template: str) -> str:
    """Render the query ``template`` for each name and combine the results with ``UNION ALL``."""
    return render_for_each(names, template, " UNION ALL ")


def non_null_list(items: str) -> str:
    """Build a list from the comma-separated expressions in ``items``, dropping nulls."""
    return f"list_filter([{items}], lambda item: item IS NOT NULL)"


def mode_subquery(column: str, table: str) -> str:
    """Build a subquery for the most frequent non-null value, breaking ties by the smallest value."""
    return f"(SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def impute_attributes(source_table: str) -> str:
    """Build a select list of the 19 attributes, imputing missing values with the mode or mean in ``source_table``."""
    columns = {
        name: f"coalesce({name}, {mode_subquery(name, source_table)})"
        for name in CATEGORIES
    }
    for name in MEASURES:
        valid_value = f"nullif({number(name)}, 0)"
        columns[name] = (
            f"coalesce({valid_value}, (SELECT avg({valid_value}) FROM {source_table}))"
        )
    return ", ".join(f"{columns[name]} AS {name}" for name in ATTRIBUTES)


FEEDBACK = non_null_list(f"""
    CASE WHEN {number("avg_utilization_ratio")} > 0.6 THEN 'high_utilization' END,
    CASE WHEN months_inactive_12_mon > 3 THEN 'long_inactive' END,
    CASE WHEN {number("total_ct_chng_q4_q1")} < 0.8 THEN 'fewer_transactions' END,
    CASE WHEN contacts_count_12_mon > 3 THEN 'many_contacts' END,
    CASE WHEN total_trans_ct > 60 THEN 'loyal_potential' END""")

COMPOSITE_SCORES = """
    CASE WHEN 4 * precision_score + recall_score = 0 THEN 0
         ELSE 5 * precision_score * recall_score / (4 * precision_score + recall_score) END AS f2,
    0.5 * f2 + 0.3 * pr_auc + 0.2 * roc_auc AS meta_score"""
