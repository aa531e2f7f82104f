"""Audience registration. Each rule is validated, then appended to the warehouse table for its rule type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from audiloom.functions.codes import collect_codes, string_array
from audiloom.functions.commerce import DECIMAL_PATTERN, HIGH_PRICE_FLOOR, PRICE_CEILING
from audiloom.functions.days import parse_day
from audiloom.operators.rules import ACTIVE, ALL_OF, ANY_OF
from audiloom.operators.search import search_segments
from audiloom.operators.stored_queries import DAY_PLACEHOLDER, validate_query
from audiloom.sources.inputs import Inputs
from audiloom.sources.literals import create_local_df
from audiloom.sources.schemas import QUERY_RULES, SEGMENT_RULES
from audiloom.sources.warehouse import Warehouse

# Predefined SQL templates for query rules.
BIG_SPENDERS_RULE = f"""SELECT deviceid AS scode
FROM commerce_events
WHERE day = '{DAY_PLACEHOLDER}'
  AND event_name = 'purchase' AND deviceid <> '-' AND platform <> 'null'
  AND price RLIKE r'{DECIMAL_PATTERN}'
  AND TRY_CAST(price AS DOUBLE) > {HIGH_PRICE_FLOOR} AND TRY_CAST(price AS DOUBLE) < {PRICE_CEILING}"""

WEEKLY_REPEAT_BUYERS_RULE = """SELECT deviceid AS scode
FROM commerce_events
WHERE day BETWEEN date_format(date_sub(to_date(:day, 'yyyyMMdd'), 6), 'yyyyMMdd') AND :day
  AND event_name = 'purchase' AND deviceid <> '-' AND platform <> 'null'
GROUP BY deviceid
HAVING count(*) >= 3"""


def register_keyword_audience(
    warehouse: Warehouse,
    dictionary: DataFrame,
    audience: str,
    terms: Sequence[str],
    day: str,
    way: str = "or",
    sign: str = ANY_OF,
) -> None:
    """Register an audience from the codes matching a keyword search. Later dictionary updates do not affect it.

    `way` is the operator that combines the search terms; `sign` sets whether a device needs any or all matched codes.
    """
    _validate_audience(audience, day)
    if sign not in (ANY_OF, ALL_OF):
        raise ValueError(f"the sign must be {ANY_OF!r} or {ALL_OF!r}, not {sign!r}")
    codes = search_segments(dictionary, terms, way).agg(
        collect_codes(col("new_code")).alias("segment_list")
    )
    rule = codes.select(
        lit(audience),
        lit(ACTIVE),
        string_array(terms),
        "segment_list",
        lit(sign),
        lit(day),
    )
    warehouse.append(SEGMENT_RULES, rule.toDF(*SEGMENT_RULES.columns))


def register_query_audience(
    warehouse: Warehouse, inputs: Inputs, audience: str, query: str, day: str
) -> None:
    """Register a SQL-defined audience. The SQL must be a single query returning `scode`, and is stored verbatim."""
    _validate_audience(audience, day)
    validate_query(query, inputs, day)
    warehouse.append(
        QUERY_RULES,
        create_local_df(
            warehouse.spark, [(audience, ACTIVE, query, day)], QUERY_RULES.schema
        ),
    )


def with_registered_rules(inputs: Inputs, warehouse: Warehouse) -> Inputs:
    """Return the inputs with the warehouse's registered rules unioned into their rule tables."""
    rule_tables = {
        table.name: inputs[table.name].unionByName(warehouse.read(table))
        for table in (SEGMENT_RULES, QUERY_RULES)
        if warehouse.exists(table)
    }
    return inputs.replacing(**rule_tables) if rule_tables else inputs


def _validate_audience(audience: str, day: str) -> None:
    if not audience:
        raise ValueError("an audience needs a code")
    parse_day(day)
