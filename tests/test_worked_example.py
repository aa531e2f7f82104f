"""Test reports against hand-calculated results for a seven-device dataset."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from audiloom.cli import get_builtin_queries
from audiloom.plans import intake
from tests.builders import (
    adid,
    make_code_rule,
    event,
    idfa,
    make_query_rule,
    collect_unique_rows,
    table,
)

READERS = sorted(adid(number) for number in range(5))
BROWSER = READERS[0]
PHONE = idfa(1)
DRIFTER = adid(9)
SHOES, HATS = (
    ("Shop", "Wear", "All", name, "1", "2", "3", code)
    for name, code in (("Shoes", "7"), ("Hats", "8"))
)

INPUT_ROWS = {
    "targets": [
        (10, "IC_books", "Books", "IC"),
        (11, "IC_tea", "Tea", "IC"),
        (12, "RFM_top", "Top", "other"),
    ],
    "categories": [(*SHOES, "20230701"), (*HATS, "20230701"), (*SHOES, "20230801")],
    "regions": [],
    "brands": [],
    "activity": [
        (BROWSER, {7: 1, 8: 2}, {99: 1}, "20230731"),
        (DRIFTER, {8: 0, 99: 1}, None, "20230731"),
        *[(BROWSER, {7: 5}, None, "20230725")] * 2,
        (BROWSER, {8: 1}, None, "20230724"),
    ],
    "persona": [
        *((reader, [10], [11], "20230701") for reader in READERS),
        (PHONE, [10, 12], [], "20230701"),
    ],
    "locations": [(PHONE, "5", "0", "20230701")],
    "predictions": [(BROWSER, [10], "20230701")],
    "carriers": [(PHONE, 1, "20230701"), (BROWSER, 9, "20230701")],
    "commerce_events": [
        event(PHONE, price="2e7", platform="iOS"),
        event(PHONE, price="30000000"),
        event(BROWSER, price="10000000"),
        event("untyped", platform="web"),
        event(None, "view", platform="web", day="20230729"),
    ],
    "segment_rules": [
        make_code_rule("books", ["10"]),
        make_code_rule("nobody", ["11", "1122331"], "and"),
    ],
    "query_rules": [
        make_query_rule(
            "shoppers",
            "SELECT deviceid AS scode FROM commerce_events WHERE day = '{day}'",
        )
    ],
}

EXPECTED_RESULTS = {
    "daily_run": {
        *(("dictionary", day, 9, 9) for day in ("20230730", "20230731", "20230801")),
        ("members", "20230731", 6 + 3, 2),
        *(("profiles", day, 6, 3) for day in ("20230730", "20230731")),
        ("profiles", "20230801", 7, 3 + 2 + 2),
    },
    "activity_lookback_segments": {
        (BROWSER, "3047", 2, "20230731"),
        (BROWSER, "3048", 1, "20230731"),
        (DRIFTER, "3048", 1, "20230731"),
    },
    "source_segment_counts": {
        (BROWSER, 2, 2, 0, 1, 0, 4),
        *((reader, 0, 2, 0, 0, 0, 2) for reader in READERS[1:]),
        (PHONE, 0, 1, 0, 0, 1, 2),
        (DRIFTER, 1, 0, 0, 0, 0, 1),
    },
    "source_coverage": {
        ("activity,persona,predictions", "adid", 1, 4.0),
        ("persona", "adid", 4, 2.0),
        ("carriers,persona", "idfa", 1, 2.0),
        ("activity", "adid", 1, 1.0),
    },
    "unmapped_codes": {
        ("brand_map", "99", "unknown", 1),
        ("category_map", "99", "unknown", 1),
        ("persona", "12", "hidden", 1),
        ("locations", "h5", "unknown", 1),
        ("carriers", "9", "unknown", 1),
    },
    "platform_id_agreement": {
        ("20230730", "idfa", "idfa", 1, 1),
        ("20230730", "adid", "idfa", 1, 1),
        ("20230730", "adid", "adid", 1, 1),
        ("20230730", "none", "none", 1, 1),
        ("20230729", "none", "none", 1, 0),
    },
    "audience_sizes": {
        ("books", 6, 1, 5, 0),
        ("nobody", 0, 0, 0, 0),
        ("shoppers", 3, 1, 1, 1),
    },
    "audience_preview": {
        (audience, position, scode, {PHONE: "idfa", "untyped": None}.get(scode, "adid"))
        for audience, members in {
            "books": [*READERS, PHONE],
            "shoppers": [BROWSER, PHONE, "untyped"],
        }.items()
        for position, scode in enumerate(sorted(members)[:5], 1)
    },
    "audience_overlap": {("books", "shoppers", 2, 6, 3, 2 / 7)},
    "price_band_buyers": {(PHONE, 2, 3e7)},
    "segment_pair_lift": {("10", "11", 5, 6, 5, 5 * 7 / (6 * 5))},
    "profiles_under_edition": {
        (BROWSER, "10,11,3047", "3048", "20230801", "adid"),
        *((reader, "10,11", "", "20230801", "adid") for reader in READERS[1:]),
        (PHONE, "10,1122331", "", "20230801", "idfa"),
        (DRIFTER, "", "3048", "20230801", "adid"),
    },
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("world")
    queries = get_builtin_queries()
    for name, rows in INPUT_ROWS.items():
        pq.write_table(
            table(spark, name, rows).toArrow(), input_dir / f"{name}.parquet"
        )
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query_fn: collect_unique_rows(query_fn(spark, str(input_dir))),
                queries[name],
            )
            for name in EXPECTED_RESULTS
        }


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_result(results, name):
    assert results[name].result() == EXPECTED_RESULTS[name]


def test_load_events_is_idempotent(spark, warehouse):
    for _ in range(2):
        intake.load_events(
            warehouse, table(spark, "commerce_events", INPUT_ROWS["commerce_events"])
        )
    assert collect_unique_rows(intake.stored_event_counts(warehouse)) == {
        ("20230730", 4, 3, 4),
        ("20230729", 1, 0, 0),
    }
