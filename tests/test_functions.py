import json
import random
import sys
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, transform
from pyspark.sql.types import StructField, StructType

from certifeed.functions import dates, lists, siret, text, xml
from tests.support.compare import collect_rows, settings
from tests.support.plain_reading import Node


def evaluate(spark, function, inputs, data_type="string") -> list:
    df = spark.createDataFrame(
        list(enumerate(inputs)), f"place int, cell {data_type}"
    ).coalesce(1)
    return [
        row[1]
        for row in sorted(
            collect_rows(df.select("place", function(F.col("cell")).alias("result")))
        )
    ]


CASES = {
    text.clean_text: {
        " a b ": "a b",
        " a\n ": "a",
        "\u200ba": "\u200ba",
        "": None,
        " \u3000": None,
        None: None,
    },
    text.null_to_empty: {None: "", " ": " "},
    text.digits_only: {"012 345-6": "0123456", "UNKNOWN": "", "٣": "", None: None},
    text.digits_to_int: {
        "0": 0,
        "007": 7,
        **dict.fromkeys(["-3", "+3", "8.5", "1 000", "", "7\n", "9" * 19, None]),
    },
    text.preview_text: {
        "abc": "abc...",
        "": "None...",
        None: "None...",
        "\U0001f950" * 101: "\U0001f950" * 100 + "...",
    },
    text.comparison_key: {" ÉCOLE \t Mie ": "école mie", "\n": None},
    text.search_terms: {
        "L'Œuvre d'été à-côté n°2": ("l", "œuvre", "d", "ete", "a", "cote", "n", "2"),
        "-": (),
    },
    dates.iso_to_dmy: {
        "2024-03-05T10:00\nx": "05/03/2024",
        "2024-13-45": "45/13/2024",
        "2024-3-5": "2024-3-5",
        "": None,
    },
    dates.parse_dmy: {
        "29/02/2024": date(2024, 2, 29),
        "01/01/0001": date(1, 1, 1),
        **dict.fromkeys(
            ["29/02/2023", "01/01/0000", "1/2/2024", "01/02/2024\n", "2024-02-01", None]
        ),
    },
    dates.date_shape: {
        None: "missing",
        "2024-02-29x": "iso",
        "29/02/2024": "day_first",
        "2023-02-29": "impossible",
        "2024-3-5": "other",
    },
    dates.parse_instant: {
        "2025-06-01T02:00:00+02:00": datetime(2025, 6, 1, tzinfo=UTC),
        "2025-06-01T02:00Z": datetime(2025, 6, 1, 2, tzinfo=UTC),
        "20250601T020003,5-0100": datetime(2025, 6, 1, 3, 0, 3, 500_000, tzinfo=UTC),
        **dict.fromkeys(
            ["2025-06-01T02:00:00", "2025-06-31T02:00:00Z", "2025-06-01", "", None]
        ),
    },
    siret.usable_siret: {
        "012 345 678 00011": "01234567800011",
        "012345678": None,
        "UNKNOWN": None,
    },
    siret.siret_quality: {
        " UNKNOWN": "missing",
        "1" * 14: "clean",
        " " + "1" * 14: "punctuated",
        "1" * 9: "company_only",
        "NA": "invalid",
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_scalar_function(spark, function):
    assert evaluate(spark, function, CASES[function]) == list(CASES[function].values())


def test_whitespace_constant_matches_unicode_whitespace():
    assert text.WHITESPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


def test_nulls_are_filled_before_stripping(spark):
    assert evaluate(
        spark, lambda col: text.fill_then_strip(col, "?"), [None, " 12 ", " "]
    ) == ["?", "12", ""]


def test_unmapped_values_pass_through(spark):
    mapped = evaluate(
        spark,
        lambda col: text.map_with_passthrough(col, {"Oui": "ACTIVE"}),
        ["Oui", "oui", None],
    )
    assert mapped == ["ACTIVE", "oui", None]


def test_row_size_counts_bytes_and_nulls(spark):
    df = spark.createDataFrame(
        [("é", "ab", None, 100)], "a string, b string, c string, d int"
    )
    assert df.select(text.row_byte_size(df.columns)).first()[0] == 2 + 2 + 4 + 3


def test_day_and_hour_truncation_uses_utc(spark):
    inputs = [
        datetime(2025, 6, 1, 23, 59, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 0, 30, tzinfo=UTC),
    ]
    assert evaluate(spark, dates.utc_day, inputs, "timestamp") == [
        ts.date() for ts in inputs
    ]
    assert evaluate(spark, dates.utc_hour, inputs, "timestamp") == [
        ts.replace(minute=0, second=0) for ts in inputs
    ]


def test_descending_sort_is_stable(spark):
    entries = [("2021", 1), ("2022", 2), ("999", 3), ("2022", 4), ("2022", 0)]
    data_type = "array<struct<year: string, n: int>>"
    (sorted_entries,) = evaluate(
        spark,
        lambda col: lists.sort_array_stable_desc(col, "year"),
        [entries],
        data_type,
    )
    assert [entry[1] for entry in sorted_entries] == [3, 2, 4, 0, 1]


def test_list_helpers_handle_null_and_empty_arrays(spark):
    inputs = [["b", None, "a", "b"], [], None]
    data_type = "array<string>"
    assert evaluate(spark, lists.length_of, inputs, data_type) == [4, 0, 0]
    assert evaluate(spark, lists.distinct_in_order, inputs, data_type) == [
        ("b", "a"),
        (),
        None,
    ]
    assert evaluate(spark, lists.join_items, inputs, data_type) == [
        "b | a | b",
        None,
        None,
    ]
    assert evaluate(
        spark, lambda col: lists.concat_lists(col, lit(["z"])), inputs[1:], data_type
    ) == [("z",), ("z",)]


def test_json_preserves_null_fields_and_null_values(spark):
    encoded = evaluate(
        spark,
        lists.to_json_nullable,
        [("007", None), None],
        "struct<code: string, label: string>",
    )
    assert json.loads(encoded[0]) == {"code": "007", "label": None}
    assert encoded[1] is None


# Synthetic XML record -> (is well-formed, raw text of its first A child). The last group is intentionally malformed.
RECORDS = {
    "<F><A> x </A><A>y</A></F>": (True, " x "),
    "<F><A/><A>y</A></F>": (True, None),
    "<F><A k='1'>a<!-- c -->&amp;<![CDATA[<b></F>]]>&#160;</A></F>": (
        True,
        "a&<b></F>\xa0",
    ),
    "<F><a>no</a><U><A>no</A><Ab/></U><A>yes</A></F>": (True, "yes"),
    "<F><F><A>inner</A></F><A>outer</A></F>": (True, "outer"),
    "<?xml version='1.0'?>\n<!-- c --><F k='1'><A>x</A></F >\n<?p?>": (True, "x"),
    "<F/>": (True, None),
    **dict.fromkeys(
        [
            "<F><A>x</A></F>tail",
            "<F><A>x</A></F><F></F>",
            "<F><A>x</A></F></F>",
            "<F><A>x</A><N>a & b</N></F>",
            "<F><A>x</a></F>",
            "<F><A>&nbsp;</A></F>",
            "<F><A>x</A>",
            "head<F/>",
            "",
            None,
        ],
        (False, None),
    ),
}


@pytest.mark.parametrize("case_sensitive", [False, True])
def test_xml_parsing_is_strict_regardless_of_session_case_sensitivity(
    spark, case_sensitive
):
    schema = StructType([StructField("A", xml.TEXT)])
    with settings(spark, {"spark.sql.caseSensitive": str(case_sensitive)}):
        records_df = spark.createDataFrame(
            [(record,) for record in RECORDS], "xml string"
        )
        parsed_df = records_df.withColumn(
            "root", xml.parse_record(F.col("xml"), "F", schema, case_sensitive)
        )
        actual = parsed_df.select(
            "xml", F.col("root").isNotNull(), xml.raw_value(F.col("root.A"))
        ).collect()
    assert {row[0]: row[1:] for row in actual} == RECORDS


def random_element(rng: random.Random, name: str, depth: int) -> str:
    def random_node() -> str:
        if depth and rng.random() < 0.6:
            return random_element(
                rng, rng.choice(["A", "A", "L", "E", "E", "U", "F", "a"]), depth - 1
            )
        return rng.choice(
            [
                "x",
                " ",
                "\n",
                "&lt;",
                "<!--<A>-->",
                "<?p ?>",
                "<![CDATA[]]>",
                "<![CDATA[<E>]]>",
            ]
        )

    start_tag = name + rng.choice(["", "", ' A="1"'])
    content = "".join(random_node() for _ in range(rng.randint(0, 4)))
    return (
        f"<{start_tag}>{content}</{name}>"
        if content or rng.random() < 0.5
        else f"<{start_tag}/>"
    )


def test_xml_parsing_matches_elementtree_on_fuzzed_records(spark):
    rng = random.Random(11)
    valid = [random_element(rng, "F", 3) for _ in range(3000)]
    offsets = [rng.randrange(len(record)) for record in valid]
    records = valid + [
        record[:i] + rng.choice(["", "<", "/"]) + record[i + 1 :]
        for record, i in zip(valid, offsets)
    ]
    schema = xml.group("A", L=xml.group(E=xml.group("A"))).elementType
    parsed_df = spark.createDataFrame(
        [(record,) for record in records], "xml string"
    ).select("xml", xml.parse_record(F.col("xml"), "F", schema).alias("root"))
    entries = transform(
        xml.get_children_of_first(F.col("root.L"), "E"),
        lambda entry: xml.raw_value(entry["A"]),
    )
    for record, well_formed, root_value, entry_values in collect_rows(
        parsed_df.select(
            "xml", F.col("root").isNotNull(), xml.raw_value(F.col("root.A")), entries
        )
    ):
        root = Node.parse(record)
        assert well_formed == bool(root), record
        for parent, actual in zip(
            [root, *root.at("L").every("E")],
            [root_value, *(entry_values or [])],
            strict=True,
        ):
            # The text value is unspecified for elements that have child elements.
            assert parent.at("A").every("*") or actual == parent.raw("A"), record
