"""Tests for entitlement claim checks. All SIRETs are synthetic."""

from certifeed.reports.entitlements import check_claims
from certifeed.sources.tables import discover_tables
from tests.support.compare import assert_rows
from tests.support.folders import write_folder

SCHOOL = "11111111100011"
ANNEX = "11111111100029"
BOARD = "22222222200022"
STRANGER = "33333333300033"


def test_check_claims_assigns_first_matching_verdict(spark, tmp_path, as_if_large):
    rows = [
        ("RS1", SCHOOL, "train"),
        ("RS1", "111 111 111 00011", "Examine"),
        ("RS1", SCHOOL, "train"),
    ]
    rows += [
        ("RS1", STRANGER[:9], "train"),
        ("RS2", SCHOOL, "train"),
        ("RS3", SCHOOL, None),
        (None, SCHOOL, "train"),
    ]
    folder = write_folder(
        tmp_path,
        fiches=[
            {"numero_fiche": f"RS{n}", "actif": None if n == 2 else "ACTIVE"}
            for n in (1, 2, 3)
        ],
        partenaires=[
            dict(
                zip(
                    ["numero_fiche", "siret_partenaire", "habilitation_partenaire"], row
                )
            )
            for row in rows
        ],
        certificateurs=[
            {"numero_fiche": "RS1", "siret_certificateur": siret}
            for siret in (SCHOOL, BOARD)
        ],
    )
    cases = [
        *[("RS1", "111.111.111-00011", SCHOOL, "partner", "Examine,train")] * 20,
        ("RS3", SCHOOL, SCHOOL, "partner", None),
        ("RS1", BOARD, BOARD, "certifier", None),
        ("RS1", ANNEX, ANNEX, "same_company", None),
        ("RS1", STRANGER, STRANGER, "not_listed", None),
        ("RS3", BOARD, BOARD, "not_listed", None),
        ("RS1", SCHOOL[:9], None, "bad_siret", None),
        ("RS2", SCHOOL, SCHOOL, "not_active", None),
        ("rs1", None, None, "unknown_fiche", None),
        (None, SCHOOL, SCHOOL, "unknown_fiche", None),
    ]
    claims_df = spark.createDataFrame(
        [(*case[:2], "?") for case in cases], ["numero_fiche", "company", "verdict"]
    )
    assert_rows(
        check_claims(claims_df, discover_tables(spark, folder), siret_column="company"),
        cases,
    )
