import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, year
from seasonstats.sinks.mirror import SourceMirror, StoreMirror
from seasonstats.sinks.store import DocumentStore, ResultSet
from tests.support.compare import assert_same_rows, rows_of
from tests.support.sessions import configured
from tests.support.tables import get_file_mtimes

STEALS = ResultSet("runner", "yearly", ("player_id", "season"))
OTHER_TYPE = ResultSet("runner", "postseason", ("player_id", "season"))

STORED_ROWS = [
    (1, 2023, 5, 1),
    (2, 2024, 5, 1),
    (3, 2024, 5, None),
    (4, 2024, 5, 1),
    (5, None, 5, 1),
]
INCOMING_ROWS = [
    (2, 2024, 6, None),
    (3, 2024, 5, 2),
    (4, 2024, 5, 1),
    (5, None, 5, 1),
    (6, 2025, 0, 0),
]


@pytest.fixture
def store(spark, tmp_path):
    return DocumentStore(spark, tmp_path / "store")


@pytest.fixture
def steals(spark):
    schema = "player_id bigint, season int, sb int, cs int"
    return lambda rows: STEALS.identify(spark.createDataFrame(rows, schema))


def read_stored_rows(
    store: DocumentStore, result_set: ResultSet = STEALS
) -> list[tuple]:
    return rows_of(store.read(result_set).drop("id", "data_type"))


@pytest.mark.parametrize("increment", [False, True])
def test_publish_upserts_new_and_changed_documents_without_deleting(
    store, steals, increment
):
    store.publish(STEALS, steals(STORED_ROWS), increment=increment)
    written_df = store.publish(
        STEALS, steals(INCOMING_ROWS), increment=increment
    ).written()
    expected = [(2, "changed"), (3, "changed"), (6, "new")]
    assert_same_rows(rows_of(written_df.select("player_id", "change")), expected)
    assert_same_rows(read_stored_rows(store), [STORED_ROWS[0], *INCOMING_ROWS])


@pytest.mark.parametrize("offered", [STORED_ROWS, []], ids=["same", "empty"])
def test_publish_without_changes_modifies_no_files(store, steals, offered):
    store.publish(STEALS, steals(STORED_ROWS))
    mtimes_before = get_file_mtimes(store.root)
    result = store.publish(STEALS, steals(offered))
    assert not result.alters_store
    assert rows_of(result.written()) == []
    assert get_file_mtimes(store.root) == mtimes_before


def test_new_column_is_added_even_if_no_document_changes(store, steals):
    store.publish(STEALS, steals([(3, 2024, 5, None)]).drop("cs"))
    store.publish(STEALS, steals([(3, 2024, 5, None)]))
    assert read_stored_rows(store) == [(3, 2024, 5, None)]


def test_container_is_partitioned_by_data_type(store, steals):
    store.publish(STEALS, steals(STORED_ROWS))
    store.publish(OTHER_TYPE, steals(INCOMING_ROWS))
    assert_same_rows(read_stored_rows(store), STORED_ROWS)
    assert all("data_type=yearly" in path for path in store.read(STEALS).inputFiles())


@pytest.mark.parametrize("as_numbers", [False, True])
def test_dates_and_epoch_days_round_trip_across_time_zones(spark, store, as_numbers):
    result_set = ResultSet("pitcher", "daily", ("game_date",))
    expected = [(19000, date(2022, 1, 8)), (-1, date(1969, 12, 31)), (None, None)]
    games_df = spark.createDataFrame(expected, "number int, game_date date")
    documents_df = result_set.identify(games_df).withColumns(
        {
            "season": year("game_date"),
            "game_date": col("number" if as_numbers else "game_date"),
        }
    )
    store.publish(result_set, documents_df)
    with configured(spark, {"spark.sql.session.timeZone": "Pacific/Pago_Pago"}):
        actual = store.read_dated(result_set).select("stored_day", "game_date")
        assert_same_rows(rows_of(actual), expected)


def mirrored_players(folder: Path) -> list[int]:
    lines = [
        line for file in folder.glob("*.json") for line in file.read_text().splitlines()
    ]
    return sorted(json.loads(line)["player_id"] for line in lines)


def test_mirror_receives_only_new_and_changed_documents(spark, steals, tmp_path):
    mirror = SourceMirror("json", {"path": f"{tmp_path}/{{container}}"})
    store = DocumentStore(spark, mirror=mirror)
    for rows in (STORED_ROWS, INCOMING_ROWS, INCOMING_ROWS):
        store.publish(STEALS, steals(rows))
    assert mirrored_players(tmp_path / "runner") == [1, 2, 2, 3, 3, 4, 5, 6]


def test_documents_are_resent_after_mirror_failure(spark, store, steals, tmp_path):
    class FailingMirror(SourceMirror):
        def send(self, result_set, documents):
            raise ConnectionError

    working_store, failing_store = (
        DocumentStore(
            spark, store.root, mirror_cls("json", {"path": str(tmp_path / "sent")})
        )
        for mirror_cls in (SourceMirror, FailingMirror)
    )
    working_store.publish(STEALS, steals(STORED_ROWS))
    with pytest.raises(ConnectionError):
        failing_store.publish(STEALS, steals(INCOMING_ROWS))
    assert_same_rows(read_stored_rows(store), STORED_ROWS)
    working_store.publish(STEALS, steals(INCOMING_ROWS))
    assert mirrored_players(tmp_path / "sent") == [1, 2, 2, 3, 3, 4, 5, 6]


def test_mirror_is_backfilled_for_each_missing_data_type(
    spark, store, steals, tmp_path
):
    mirrored_store = DocumentStore(
        spark, store.root, SourceMirror("json", {"path": f"{tmp_path}/sent"})
    )
    for target in (store, mirrored_store, mirrored_store):
        target.publish(STEALS, steals(STORED_ROWS[:2]))
        target.publish(OTHER_TYPE, steals(STORED_ROWS[2:]))
    assert mirrored_players(tmp_path / "sent") == [1, 2, 3, 4, 5]


def test_store_mirror_keeps_replica_in_sync(spark, store, steals):
    replica = DocumentStore(spark)
    mirrored_store = DocumentStore(spark, store.root, StoreMirror(replica.root))
    store.publish(STEALS, steals(STORED_ROWS[:3]))
    mirrored_store.publish(STEALS, steals(STORED_ROWS[3:]))
    mirrored_store.publish(STEALS, steals(INCOMING_ROWS))
    mtimes_before = get_file_mtimes(replica.root)
    mirrored_store.publish(STEALS, steals(INCOMING_ROWS))
    assert get_file_mtimes(replica.root) == mtimes_before
    assert_same_rows(read_stored_rows(replica), read_stored_rows(store))
