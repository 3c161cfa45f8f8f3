"""Loading batches into a stored star schema.  All invoice lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from tillroll.plans.star_load import StarLoad
from tillroll.runtime import checkpoint_root
from tillroll.sources.storage import TableGroup

STAGING = (
    "staging_id long, invoice_no string, stock_code string, description string, quantity int,"
    " invoice_date timestamp_ntz, unit_price decimal(12,4), customer_id string, country string, imported_at timestamp"
)
CUT_OFF = dt.date(2023, 10, 1)


def line(number, code, text, customer, loaded, invoice="1", day=dt.datetime(2023, 9, 1), country="Malta"):
    return (number, invoice, code, text, number, day, Decimal(2), customer, country, dt.datetime.fromisoformat(loaded).replace(tzinfo=dt.timezone.utc))


LINES = [
    line(1, "b", "Box", "20", "2023-09-02"),
    line(2, "d", "Doll", None, "2023-09-30T23:59:59"),
    line(3, "c", "Cup", "30", "2023-10-01"),
    line(4, "a", "Axe", "10", "2023-10-01", day=None),  # undated, but its members get keys
    line(5, "B", "Big box", "20 ", "2023-10-02", invoice="2"),
    (6, *line(1, "B", "BOX", "20", "2023-10-02")[1:]),  # a copy of the first line
    line(7, "B", "big BOX", "40", "2023-10-02", invoice="3", country="Peru"),
    line(8, "a", "Axe", "10", "2023-10-02", invoice="4"),
]


@pytest.fixture
def target(spark) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/test-star-{uuid.uuid4().hex}"


def schema_of(spark, target) -> StarLoad:
    return StarLoad(spark, spark.createDataFrame(LINES, STAGING), target, CUT_OFF)


def contents(schema: StarLoad) -> tuple:
    dims = schema.dimensions()
    rows = lambda df, *columns: sorted(tuple(r) for r in df.select(*columns).collect())
    return (
        rows(schema.fact_sales(), "sales_key", "product_key", "customer_key", "country_key"),
        rows(dims.product, "product_key", "stock_code", "product_description"),
        rows(dims.customer, "customer_key", "customer_id"),
        rows(dims.country, "country_key", "country_name"),
        rows(schema.audit_log(), "audit_id", "source_rows", "output_rows", "rows_removed"),
    )


WANTED = (
    [(1, 2, 2, 2), (2, 3, 1, 2), (3, 5, 4, 2), (5, 2, 2, 2), (7, 2, 5, 3), (8, 4, 3, 2)],
    [(1, "UNKNOWN", "Unknown Product"), (2, "B", "Big box"), (3, "d", "Doll"), (4, "a", "Axe"), (5, "c", "Cup")],
    [(1, "UNKNOWN"), (2, "20"), (3, "10"), (4, "30"), (5, "40")],
    [(1, "Unknown"), (2, "Malta"), (3, "Peru")],
    [(1, 2, 2, 0), (2, 2, 1, 1), (3, 4, 3, 1)],
)


def test_batches_keep_issued_keys_and_load_once(spark, target):
    schema = schema_of(spark, target)
    batches = schema.batches()
    assert batches == {"initial": 2, "2023-10-01": 2, "2023-10-02": 4}
    for batch, lines in batches.items():
        assert schema.load({batch: lines}) == 1
        if batch == "2023-10-01":
            assert (2, "b", "Box") in contents(schema)[1]
    assert contents(schema) == WANTED
    again = schema_of(spark, target)
    assert again.load(batches) == 0 and contents(again) == WANTED


def test_a_load_stopped_at_any_write_is_done_again(spark, target, monkeypatch):
    batches = schema_of(spark, target).batches()
    first = batches.pop("initial")
    schema_of(spark, target).load({"initial": first})
    write, tables = TableGroup.store, []
    monkeypatch.setattr(TableGroup, "store", lambda self, name, *a: (tables.append(name), write(self, name, *a))[1])
    monkeypatch.setattr(TableGroup, "record", lambda self: (_ for _ in ()).throw(InterruptedError))
    with pytest.raises(InterruptedError):
        schema_of(spark, target).load(batches)
    monkeypatch.undo()
    for stop_after in tables:

        def stop(self, name, *a):
            rows = write(self, name, *a)
            if name == stop_after:
                raise InterruptedError
            return rows

        monkeypatch.setattr(TableGroup, "store", stop)
        with pytest.raises(InterruptedError):
            schema_of(spark, target).load(batches)
        monkeypatch.undo()
        assert schema_of(spark, target).loaded() == {"initial": 1}
    schema = schema_of(spark, target)
    assert schema.load(batches) == 2 and contents(schema) == WANTED
