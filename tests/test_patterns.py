"""Compare frequent itemsets and sequential patterns with brute-force counts."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from footfall import schemas
from footfall.plans import journeys
from footfall.reports import patterns
from tests.builders import flatten_events, frame, item, read_table
from tests.compare import assert_matches_sql, assert_rows_equal

parametrize_datasets = pytest.mark.parametrize(
    "dataset", ["awkward", "sf0.01", "empty"]
)


@parametrize_datasets
def test_frequent_baskets(spark, datasets, dataset):
    baskets = defaultdict(set)
    for order in read_table(datasets[dataset], "dw_purchases"):
        for line_item in filter(None, order["items"] or []):
            if None not in (order["order_id"], line_item["product_id"]):
                baskets[order["session_key"], order["order_id"]].add(
                    line_item["product_id"]
                )
    counts = Counter(
        itemset
        for basket in baskets.values()
        for size in range(len(basket))
        for itemset in combinations(sorted(basket), size + 1)
    )
    assert_rows_equal(
        journeys.frequent_baskets(spark, datasets[dataset]),
        [
            (",".join(itemset), len(itemset), n, n / len(baskets))
            for itemset, n in counts.items()
            if n >= 3 and n * 500 >= len(baskets)
        ],
    )


@parametrize_datasets
def test_frequent_page_sequences(spark, datasets, dataset):
    paths = [
        [e["page_url"] for e in flatten_events(visit) if e["event_type"] == "page_view"]
        for visit in read_table(datasets[dataset], "lake_visits")
    ]
    paths = list(
        filter(None, ([url for url in path if url is not None] for path in paths))
    )

    def extend_prefix(prefix: list, suffixes: list[list]):
        for url, n in Counter(
            url for suffix in suffixes for url in set(suffix)
        ).items():
            if n >= 5 and n * 200 >= len(paths):
                pages = [*prefix, url]
                if prefix:
                    yield " > ".join(pages), len(pages), n, n / len(paths)
                if len(pages) < 5:
                    yield from extend_prefix(
                        pages,
                        [
                            suffix[suffix.index(url) + 1 :]
                            for suffix in suffixes
                            if url in suffix
                        ],
                    )

    assert_rows_equal(
        journeys.frequent_page_sequences(spark, datasets[dataset]),
        extend_prefix([], paths),
    )


@pytest.mark.parametrize("dataset", ["awkward", "sf0.1"])
def test_wide_basket_pair_counts_match_sql(spark, datasets, dataset, monkeypatch):
    monkeypatch.setattr(patterns, "NARROW_BASKET", 2)
    actual = journeys.products_bought_together(spark, datasets[dataset])
    assert_matches_sql(actual, journeys.PRODUCTS_BOUGHT_TOGETHER_SQL, datasets[dataset])


def test_products_bought_together_handles_full_catalogue_orders(spark):
    catalogue = [item(f"P-{n:04d}") for n in range(1500)]
    orders = [
        {"session_key": "k", "order_id": order_id, "items": catalogue}
        for order_id in "ab"
    ]
    actual = patterns.products_bought_together(
        frame(spark, orders, schemas.STAR_SCHEMAS[schemas.PURCHASES]), top=1
    )
    assert_rows_equal(
        actual.groupBy("other_id", "baskets").count(),
        [("P-0000", 2, 1499), ("P-0001", 2, 1)],
    )
