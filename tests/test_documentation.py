"""Test that the documentation stays in sync with the code."""

import datetime
import re
from pathlib import Path

from panelcast.plans.catalog import named_queries
from tests.support import day, make_seasonal_series, make_series_rows

REPO_ROOT = Path(__file__).parents[1]


def test_every_query_is_documented():
    text = (REPO_ROOT / "docs/queries.md").read_text()
    assert [name for name in named_queries() if f"| `{name}` |" not in text] == []


def test_readme_examples_run(spark, tmp_path):
    schema = "sold_on date, shop string, aisle string, revenue double"
    update = (1, datetime.datetime(2024, 6, 1), day(100), "A", "Power", 5.0)
    feed = spark.createDataFrame(
        [update], f"update_id long, published_at timestamp_ntz, {schema}"
    )
    feed.write.parquet(f"{tmp_path}/feed")

    namespace = {
        "spark": spark,
        "sales": spark.createDataFrame(
            make_series_rows("A", make_seasonal_series(100, seed=1)), schema
        ),
    }
    for example in re.findall(
        r"```python\n(.*?)```", (REPO_ROOT / "README.md").read_text(), re.DOTALL
    ):
        exec(re.sub('"(?=feed|state/)', f'"{tmp_path}/', example), namespace)
    try:
        while namespace["query"].lastProgress is None:
            namespace["query"].awaitTermination(1)
    finally:
        namespace["query"].stop()
    assert namespace["ranking"].count() == namespace["winners"].count() == 1
    assert namespace["job"].table.read().count() == 101
