"""Helpers for selecting, renaming and reshaping columns."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import NumericType, StringType

from holdfast.functions.values import typed_literal, number

# Korean column display names shown to staff.
DISPLAY_NAMES = {
    "member_id": "회원 ID",
    "attrition_flag": "이탈 여부",
    "customer_age": "나이",
    "gender": "성별",
    "dependent_count": "부양 가족 수",
    "education_level": "학력",
    "marital_status": "결혼 여부",
    "income_category": "소득 구간",
    "card_category": "카드 등급",
    "months_on_book": "고객 관계 기간",
    "total_relationship_count": "총 상품 수",
    "months_inactive_12_mon": "12개월 중 비활성화 개월 수",
    "contacts_count_12_mon": "12개월 중 Contact 횟수",
    "credit_limit": "신용한도",
    "total_revolving_bal": "총 리볼빙 금액",
    "avg_open_to_buy": "평균 사용가능 금액",
    "total_amt_chng_q4_q1": "거래금액 변화율",
    "total_trans_amt": "총 거래량",
    "total_trans_ct": "총 거래 횟수",
    "total_ct_chng_q4_q1": "거래 횟수 변화율",
    "avg_utilization_ratio": "평균 신용 사용률",
    "naive_bayes_1": "예측 모델 1",
    "naive_bayes_2": "예측 모델 2",
    "probability": "이탈 확률",
    "grade": "고객 등급",
    "at_risk": "이탈 위험",
}


def to_display_names(
    df: DataFrame, names: Mapping[str, str] = DISPLAY_NAMES
) -> DataFrame:
    """Rename columns to their display names. Mapped columns that are missing from ``df`` are ignored."""
    return df.toDF(*(names.get(column, column) for column in df.columns))


def to_source_names(
    df: DataFrame, names: Mapping[str, str] = DISPLAY_NAMES
) -> DataFrame:
    """Restore source column names, reversing :func:`to_display_names`."""
    return to_display_names(df, {display: source for source, display in names.items()})


def get_string_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def get_numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def explode_named_rows(
    name_column: str, rows: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator expression that explodes a wide row into one row per name, such as one per metric."""
    structs = (
        struct(
            lit(name).alias(name_column),
            *(value.alias(column) for column, value in values.items()),
        )
        for name, values in rows.items()
    )
    return inline(array(*structs))


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as model coefficients.

    The rows are embedded as a literal, so reading them does not require a Python worker.
    """
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(list(rows), f"array<struct<{schema}>>"))
    )


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one ``measure, value`` row per non-null value, so a single aggregation covers all measures."""
    numeric_df = df.select(*keep, *(number(name).alias(name) for name in measures))
    return numeric_df.unpivot(list(keep), list(measures), "measure", "value").filter(
        col("value").isNotNull()
    )


def aggregate_per_measure(
    df: DataFrame, measures: Sequence[str], **aggregates: str
) -> dict[str, dict[str, Any]]:
    """Compute the named SQL ``aggregates`` for each measure in a single scan.

    In each expression, ``{}`` is a placeholder for the measure's value, which may be null.
    """
    numeric_df = df.select(*(number(name).alias(name) for name in measures))
    agg_exprs = [
        template.replace("{}", f"`{name}`")
        for name in measures
        for template in aggregates.values()
    ]
    results = iter(numeric_df.selectExpr(*agg_exprs).first() if agg_exprs else ())
    return {
        name: {aggregate: next(results) for aggregate in aggregates}
        for name in measures
    }
