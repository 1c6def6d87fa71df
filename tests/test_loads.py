"""Check target table contents after load and merge jobs, including rejected loads and reruns."""

from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from dimkeep import TableSpec, Warehouse, try_insert
from dimkeep.functions.dates import today
from dimkeep.jobs import (
    appends,
    checks,
    inspection,
    loads,
    merges,
    profiles,
    quality,
    schema_changes,
)
from dimkeep.jobs.run import AS_OF_VARIABLE
from dimkeep.plans.dimensions import CHANNELS, CUSTOMER, CUSTOMER_COLUMNS
from dimkeep.sources.small import create_small_dataframe
from tests.support import (
    SOURCES,
    customer,
    make_message,
    read_target_rows,
    tuples,
    write_sources,
    write_table,
)

CHANNEL = {"channel_id": 1, "channel_desc": "Shop", "channel_class": "Mail order"}


def test_conflicting_country_names_reject_entire_load(spark, tmp_path, target):
    core = [
        customer(1),
        customer(2),
        customer(3, country_name="Other"),
        customer(4, country_id=2),
    ]
    result = loads.load_country(
        spark, write_sources(tmp_path, customers_core=core), target
    )
    expected = [(1, "PK_COUNTRY", False), (1, "PK_COUNTRY", False), (2, "", False)]
    assert tuples(result.select("country_id", "broken", "loaded")) == expected
    assert read_target_rows(spark, target, "country") == []


def test_customer_merge_prefers_extension_and_validates_only_merged_values(
    spark, tmp_path, target
):
    core = [
        customer(key, cust_gender=gender)
        for key, gender in enumerate(["M", "M", None, "X", "U"])
    ]
    extension = [
        {"cust_id": 0, "cust_gender": "F", "cust_credit_limit": Decimal("-0.004")},
        {"cust_id": 1, "cust_credit_limit": Decimal("1.005")},
        {"cust_id": 2},
        {"cust_id": 3, "cust_gender": "F "},
        *[{"cust_id": 77, "cust_year_of_birth": 5}] * 2,
    ]
    sources = write_sources(tmp_path, customers_core=core, customers_ext=extension)
    assert loads.load_customer(spark, sources, target).filter("loaded").count() == len(
        core
    )
    assert read_target_rows(
        spark, target, "customer", "cust_id", "cust_gender", "cust_credit_limit"
    ) == [
        (0, "F", Decimal("0.00")),
        (1, "M", Decimal("1.01")),
        (2, None, None),
        (3, "F", None),
        (4, "U", None),
    ]
    assert Warehouse(spark, target).table("customer").spec == CUSTOMER


@pytest.mark.parametrize(
    ("extension", "broken"),
    [
        ([{"cust_id": 1}] * 2, ["", "PK_CUSTOMER", "PK_CUSTOMER"]),
        ([{"cust_id": 1, "cust_gender": ""}], ["", "CK_CUSTOMER_GENDER"]),
    ],
)
def test_duplicate_extension_rows_and_empty_genders_are_rejected(
    spark, tmp_path, target, extension, broken
):
    core = [customer(1, cust_gender="M"), customer(2)]
    sources = write_sources(tmp_path, customers_core=core, customers_ext=extension)
    assert (
        sorted(
            row.broken for row in loads.load_customer(spark, sources, target).collect()
        )
        == broken
    )
    assert read_target_rows(spark, target, "customer") == []


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loads.load_country, "country"),
        (loads.load_customer, "customer"),
        (loads.load_channels, "channels"),
    ],
)
def test_load_rerun_is_rejected_with_primary_key_violation(
    spark, tmp_path, target, job, table
):
    sources = write_sources(
        tmp_path, customers_core=[customer(1)], channel_source=[CHANNEL]
    )
    outcomes = [
        tuples(job(spark, sources, target).select("broken", "loaded")) for _ in range(2)
    ]
    assert outcomes == [[("", True)], [(f"PK_{table.upper()}", False)]]
    assert len(read_target_rows(spark, target, table)) == 1


def test_rejected_country_load_blocks_customers_but_not_channels(
    spark, tmp_path, target
):
    core = [customer(1), customer(2, country_name="Other")]
    sources = write_sources(tmp_path, customers_core=core, channel_source=[CHANNEL])
    assert tuples(loads.load_all_dimensions(spark, sources, target)) == [
        ("channels", 1, 0, True, 1),
        ("country", 2, 2, False, 0),
        ("customer", 2, 2, False, 0),
    ]
    assert Warehouse(spark, target).table("channels").spec == CHANNELS


def test_rerun_with_same_load_id_loads_only_pending_tables(spark, tmp_path, target):
    invalid_sources = write_sources(
        tmp_path / "first",
        customers_core=[customer(1, cust_email="")],
        channel_source=[CHANNEL],
    )
    fixed_sources = write_sources(
        tmp_path / "fixed", customers_core=[customer(1)], channel_source=[CHANNEL]
    )
    loads.load_all_dimensions(spark, invalid_sources, target, load_id="october")
    report = loads.load_all_dimensions(spark, fixed_sources, target, load_id="october")
    expected = [("channels", 0, 1), ("country", 0, 1), ("customer", 1, 1)]
    assert tuples(report.select("table_name", "n_offered", "n_stored")) == expected


def test_each_schema_change_resolves_one_violation_and_rows_load_once(
    spark, tmp_path, target
):
    extension = [
        {
            "cust_id": 1,
            "cust_marital_status": "separated",
            "cust_income_level": "M: 400,000 and upwards",
        }
    ]
    sources = write_sources(
        tmp_path, customers_core=[customer(1)], customers_ext=extension
    )
    report = loads.relax_and_retry_customer_load(spark, sources, target)
    assert tuples(report.filter("n_rows > 0").groupBy("rule_name").max("stage")) == [
        ("CK_CUSTOMER_INCOME", 2),
        ("CK_CUSTOMER_MARITAL", 1),
        ("LENGTH", 0),
    ]
    assert read_target_rows(spark, target, "customer", "cust_id") == [(1,)]


def test_reads_sources_from_catalog_tables(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        customers_core=[customer(1), customer(2)],
        stored_customers=[customer(1)],
    )
    for name in SOURCES:
        spark.read.parquet(
            f"{source_dir}/{name}.parquet"
        ).createOrReplaceGlobalTempView(name)
    result = appends.append_new_customers(spark, "catalog:global_temp")
    assert tuples(result.select("cust_id", "origin")) == [
        (1, "stored"),
        (2, "appended"),
    ]


def test_missing_source_column_raises_instead_of_reading_nulls(spark, tmp_path):
    write_table(
        tmp_path / "channel_source.parquet",
        SOURCES["channel_source"].only(*CHANNEL),
        [CHANNEL],
    )
    with pytest.raises(AnalysisException, match="channel_total"):
        loads.load_channels(spark, str(tmp_path))


def test_append_is_idempotent(spark, tmp_path, target):
    core = [customer(1, cust_email="not checked"), customer(2)]
    sources = write_sources(
        tmp_path, customers_core=core, stored_customers=[customer(1)]
    )
    runs = [
        appends.append_new_customers(spark, sources, target).select("origin")
        for _ in range(2)
    ]
    assert list(map(tuples, runs)) == [
        [("appended",), ("stored",)],
        [("stored",), ("stored",)],
    ]


def test_only_accepted_batches_are_appended(spark, tmp_path, target):
    batches = {
        1: [10, None],
        2: [10, 11],
        3: [11, 12],
        4: [12, 13],
        5: [14, 14],
        6: [1, 15],
    }
    batch_key_pairs = [
        (batch_id, key) for batch_id, keys in batches.items() for key in keys
    ]
    feed = [
        make_message(feed_id, key, batch_id=batch_id)
        for feed_id, (batch_id, key) in enumerate(batch_key_pairs)
    ]
    sources = write_sources(
        tmp_path, customer_feed=feed, stored_customers=[customer(1)]
    )
    appends.append_customer_batches(spark, sources, target)
    outcomes = [
        "invalid_rows",
        "accepted",
        "loaded_key",
        "accepted",
        "repeated_key",
        "stored_key",
    ]
    assert read_target_rows(
        spark, target, "batch_outcomes", "batch_id", "outcome"
    ) == list(zip(batches, outcomes))
    assert read_target_rows(spark, target, "customer", "cust_id") == [
        (1,),
        (10,),
        (11,),
        (12,),
        (13,),
    ]


def test_jobs_run_sequentially_on_same_target(spark, tmp_path, target):
    feed = [
        make_message(1, 2, cust_gender="F  "),
        make_message(2, 3, cust_gender="F  ", cust_email="none"),
        make_message(3, 1, cust_gender="U"),
    ]
    updates = [make_message(1, 2, cust_year_of_birth=" 1984")]
    sources = write_sources(
        tmp_path,
        customers_core=[customer(1)],
        customer_feed=feed,
        demographics_feed=updates,
    )
    loads.load_all_dimensions(spark, sources, target)

    appends.append_with_quarantine(spark, sources, target)
    assert read_target_rows(spark, target, "customer", "cust_id", "cust_gender") == [
        (1, None),
        (2, "F"),
    ]
    assert read_target_rows(
        spark, target, "customer_quarantine", "cust_gender", "broken"
    ) == [
        ("F  ", "CK_CUSTOMER_EMAIL"),
        ("U", "PK_CUSTOMER"),
    ]

    actions = [
        merges.upsert_customers(spark, sources, target).select("action")
        for _ in range(2)
    ]
    assert list(map(tuples, actions)) == [
        [("unchanged",), ("updated",)],
        [("unchanged",), ("unchanged",)],
    ]
    assert read_target_rows(spark, target, "refused_changes", "feed_id") == [(2,)]

    merges.merge_demographics(spark, sources, target)
    columns = (
        "cust_id",
        "cust_first_name",
        "cust_gender",
        "cust_year_of_birth",
        "feed_id",
    )
    assert read_target_rows(spark, target, "customer", *columns) == [
        (1, "Ada", "U", None, 3),
        (2, "Ada", "F", 1984, 1),
    ]


def test_replaced_domain_constraints_are_enforced_on_later_loads(
    spark, tmp_path, target
):
    sources = write_sources(
        tmp_path, stored_customers=[customer(1, cust_marital_status="it's complicated")]
    )
    schema_changes.replace_domain_constraints(spark, sources, target)
    table = Warehouse(spark, target).table("customer")
    assert CUSTOMER.dropped_from(table.spec) == {
        "FK_CUSTOMER_MARITAL",
        "FK_CUSTOMER_INCOME",
    }
    for status, expected_violations in (
        ("engaged", {"FK_CUSTOMER_MARITAL": 1}),
        ("it's complicated", {}),
    ):
        row = customer(2, cust_marital_status=status)
        df = create_small_dataframe(
            spark, [[row.get(name) for name in CUSTOMER_COLUMNS]], CUSTOMER.schema
        )
        assert try_insert(table, df).broken == expected_violations


def test_replaced_domain_constraints_are_enforced_on_partial_updates(
    spark, tmp_path, target
):
    stored_customers = [
        customer(1, cust_marital_status="single"),
        customer(2, cust_marital_status="widow"),
    ]
    updates = [
        make_message(1, 1, cust_marital_status="widow"),
        make_message(2, 1, hour=1, cust_marital_status="engaged"),
    ]
    sources = write_sources(
        tmp_path, stored_customers=stored_customers, demographics_feed=updates
    )
    schema_changes.replace_domain_constraints(spark, sources, target)
    merges.merge_demographics(spark, sources, target)
    assert read_target_rows(spark, target, "customer", "cust_marital_status") == [
        ("widow",),
        ("widow",),
    ]
    report = checks.check_stored_dimensions(spark, sources, target).collect()
    assert "FK_CUSTOMER_MARITAL" in {row.rule_name for row in report}
    assert not any(row.n_breaking for row in report)


def test_repair_writes_recovered_rows_separately_and_adds_no_violations(
    spark, awkward_dir, target
):
    result = quality.repair_quarantined_rows(spark, awkward_dir, target).collect()
    assert all(
        set(row.broken_after.split(",")) - {""} <= set(row.broken_before.split(","))
        for row in result
    )
    for table, recovered in (("recovered_rows", True), ("unrecovered_rows", False)):
        expected = sorted(
            (row.feed_id,) for row in result if row.recovered == recovered
        )
        assert (
            expected and read_target_rows(spark, target, table, "feed_id") == expected
        )


def test_csv_ingestion_records_source_file_names(spark, tmp_path, target, empty_dir):
    # Synthetic test data: one valid line and two deliberately corrupted lines.
    valid_line = '7,Ada,"Say ""hi"", please",F,,,,,,,1, 1984 ,,"",.005'
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "north side.csv").write_bytes(
        f"CUST_ID,...\r\n{valid_line}\r\n\r\n{valid_line},\r{valid_line}x".encode()
    )
    appends.ingest_customer_files(
        spark, empty_dir, target, files_dir=str(tmp_path / "files")
    )
    columns = (
        "file_name",
        "cust_last_name",
        "cust_year_of_birth",
        "cust_income_level",
        "cust_credit_limit",
    )
    assert read_target_rows(spark, target, "staged_customers", *columns) == [
        ("north side.csv", 'Say "hi", please', 1984, None, Decimal("0.01"))
    ]
    rejected = [("bad_number", f"{valid_line}x"), ("malformed", f"{valid_line},")]
    assert (
        read_target_rows(spark, target, "rejected_lines", "status", "raw_line")
        == rejected
    )


def test_channel_classes_are_sorted_by_code_point_with_nulls_first(spark, tmp_path):
    classes = [
        None,
        "",
        " Other",
        "Direct",
        "direct",
        "Émis",
        "\N{HALFWIDTH WHITE CIRCLE}",
        "😀",
    ]
    sources = write_sources(
        tmp_path, channel_source=[{"channel_class": name} for name in classes[::-1] * 2]
    )
    rows = profiles.profile_channel_classes(spark, sources).collect()
    assert [(row.position, row.channel_class) for row in rows] == list(
        enumerate(classes, start=1)
    )


def test_channel_listings_and_saved_classes_are_sorted(spark, tmp_path, target):
    classes = [None, "", " Other", "Direct", "Indirect", "direct", "Émis"]
    channels = [
        {"channel_id": 100 - i, "channel_class": name}
        for i, name in enumerate(classes[::-1] * 3)
    ]
    sources = write_sources(tmp_path, channel_source=channels)
    assert [
        row.channel_class
        for row in inspection.channel_classes(spark, sources).collect()
    ] == classes
    rows = inspection.channels_by_class(spark, sources).collect()
    sort_keys = [(classes.index(row.channel_class), row.channel_id) for row in rows]
    assert len(sort_keys) == len(channels) and sort_keys == sorted(sort_keys)
    loads.load_channels(spark, sources, target)
    assert read_target_rows(spark, target, "channel_classes") == [
        (name,) for name in classes
    ]


def test_malformed_source_numbers_reject_load_without_raising(spark, tmp_path, target):
    sources = write_sources(tmp_path, customers_core=[customer(1), customer(2)])
    string_spec = TableSpec.of_types(
        "customers_ext",
        **dict.fromkeys(SOURCES["customers_ext"].column_names, "string"),
    )
    years = {"1": "abc", " 02": "1984", "two": "1"}
    extension = [
        {"cust_id": key, "cust_year_of_birth": year} for key, year in years.items()
    ]
    write_table(tmp_path / "customers_ext.parquet", string_spec, extension)
    result = loads.load_customer(spark, sources, target).select(
        "cust_id", "cust_year_of_birth", "broken", "loaded"
    )
    assert tuples(result) == [(1, None, "TYPE", False), (2, 1984, "", False)]
    assert tuples(
        schema_changes.drop_constraint(spark, sources).filter("n_rows > 0")
    ) == [("TYPE", 1)]


def test_as_of_date_defaults_to_current_date(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(AS_OF_VARIABLE)
    extension = [{"cust_id": 1, "cust_year_of_birth": today().year}]
    sources = write_sources(
        tmp_path, customers_core=[customer(1)], customers_ext=extension
    )
    assert loads.load_customer(spark, sources).first().loaded


def test_stored_value_padded_beyond_column_width_satisfies_replaced_constraints(
    spark, tmp_path, target
):
    sources = write_sources(
        tmp_path,
        stored_customers=[customer(1, cust_marital_status="single" + " " * 20)],
    )
    schema_changes.replace_domain_constraints(spark, sources, target)
    assert not any(
        row.n_breaking
        for row in checks.check_stored_dimensions(spark, sources, target).collect()
    )
