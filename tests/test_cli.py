import json
from datetime import timedelta

import pytest

from certifeed.cli import main
from certifeed.directory import available_queries
from certifeed.plans.lookups import lookup_partners_by_siret_prefix
from certifeed.registry.relations import build_fiche_overview
from tests.support import brute_force
from tests.support.compare import assert_rows
from tests.support.folders import (
    BASE_TIMESTAMP,
    archive,
    xml_document,
    feed_record,
    fiche_xml,
    write_folder,
)
from tests.support.plain_reading import open_folder


@pytest.fixture
def run(spark):
    return lambda *args: main(list(map(str, args)), spark)


def test_list_prints_every_query_with_description(run, capsys):
    assert run("list") == 0
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(available_queries())


def test_end_to_end_from_saved_catalog_to_published_tables(
    run, store, awkward_dir, tmp_path, capsys
):
    data = open_folder(awkward_dir)
    (tmp_path / "catalog.json").write_text(
        json.dumps(json.loads(data.last_response.body), indent=2)
    )
    input_args = (
        "--catalog",
        tmp_path / "*.json",
        "--landing",
        f"{awkward_dir}/landed_files.parquet",
    )
    assert run("set-up", store.root, "--tables", awkward_dir) == 0
    assert run("sync-catalog", store.root, *input_args) == 0
    assert run("enrich-day", store.root, *input_args, "--day", "2025-06-02") == 0
    assert store.current().number == 3
    assert_rows(
        build_fiche_overview(store.current()), brute_force.sync_from_catalog(data)
    )
    assert (
        run("status", store.root)
        == run("children", store.root, "RS5000")
        == run("partners", store.root, "012")
        == 0
    )
    assert "rejected_records" in capsys.readouterr().out
    fiche_number = data.fiches[0].numero_fiche
    assert (
        run("fiches", store.root, fiche_number, "unknown") == 0
        and fiche_number in capsys.readouterr().out
    )
    assert (
        run("truncate", store.root, "partenaires")
        == run("compact", store.root, "sync_status")
        == 0
    )
    assert lookup_partners_by_siret_prefix(store.current(), "").isEmpty()
    assert (
        run(
            "show",
            store.root,
            "partenaires",
            "--version",
            1,
            "--output",
            tmp_path / "before",
        )
        == 0
    )
    assert store.spark.read.parquet(str(tmp_path / "before")).count() == len(
        data.partenaires
    )


def test_rejected_sync_exits_with_error(run, store, tmp_path, capsys):
    (tmp_path / "void.xml").write_bytes(xml_document())
    assert run("sync-xml", store.root, tmp_path / "void.xml") == 1
    assert "no record" in capsys.readouterr().err


def test_trial_run_is_published_only_when_valid_and_chosen(run, store, tmp_path):
    for folder, content in {
        "sound": xml_document(fiche_xml("RS1")),
        "cut": b"<FICHES>",
    }.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "a.xml").write_bytes(content)
    assert (
        run("try-xml", store.root, *tmp_path.glob("*/a.xml")) == 0
        and store.table("fiches").isEmpty()
    )
    assert [
        run("choose-run", store.root, tmp_path / folder) for folder in ("cut", "sound")
    ] == [1, 0]
    csv_rows = [{"line_id": 1, "numero_fiche": "RS1", "actif": "INACTIVE"}]
    assert (
        run(
            "refresh-statuses",
            store.root,
            write_folder(tmp_path / "data", csv_standard=csv_rows),
        )
        == 0
    )
    assert_rows(
        store.table("fiches").select("numero_fiche", "actif"), [("RS1", "INACTIVE")]
    )


def test_preview_and_lookup_read_zip_archives(run, tmp_path, capsys):
    (tmp_path / "a.zip").write_bytes(
        archive(
            {
                "a.xml": xml_document(
                    fiche_xml("RS1"), fiche_xml("RS2", INTITULE="Second")
                )
            }
        )
    )
    assert (
        run("preview", tmp_path / "a.zip", "--records", 1) == 0
        and "Second" not in capsys.readouterr().out
    )
    assert (
        run("look-up", "RS2", tmp_path / "a.zip") == 0
        and "Second" in capsys.readouterr().out
    )


def test_follow_snapshots_waits_for_manifest(run, store, tmp_path):
    feed = [
        feed_record(1, fiche_xml("RS1"), day=2),
        feed_record(2, fiche_xml("RS2"), day=9),
    ]
    manifests = [
        {
            "snapshot_date": feed[0]["snapshot_date"],
            "record_count": 1,
            "completed_at": BASE_TIMESTAMP,
        }
    ]
    folder = write_folder(
        tmp_path / "data", feed_records=feed, snapshot_manifests=manifests
    )
    assert (
        run(
            "follow",
            "snapshots",
            store.root,
            folder,
            "--checkpoint",
            tmp_path / "checkpoint",
        )
        == 0
    )
    assert_rows(store.table("fiches").select("numero_fiche"), [("RS1",)])


def test_follow_schedule_runs_due_ticks(run, store, tmp_path):
    feed = [
        feed_record(1, fiche_xml("RNCP1")),
        feed_record(2, fiche_xml("RS1"), registry="RS"),
    ]
    manifests = [
        {**record, "record_count": 1, "completed_at": record["received_at"]}
        for record in feed
    ]
    folder = write_folder(
        tmp_path / "data", feed_records=feed, export_manifests=manifests
    )
    assert (
        run(
            "follow",
            "schedule",
            store.root,
            folder,
            "--checkpoint",
            tmp_path / "checkpoint",
            "--at",
            "07:30",
        )
        == 0
    )
    assert_rows(
        store.table("schedule_log").select("tick", "fiche_count"),
        [(BASE_TIMESTAMP + timedelta(hours=31.5), 2)],
    )


def test_check_claims_reports_unknown_fiche(spark, run, store, tmp_path, capsys):
    spark.sql("SELECT 'RS1' AS numero_fiche, '1' AS siret").write.parquet(
        str(tmp_path / "claims")
    )
    assert (
        run("set-up", store.root)
        == run("check-claims", store.root, tmp_path / "claims")
        == 0
    )
    assert "unknown_fiche" in capsys.readouterr().out


def test_query_accepts_typed_parameters(spark, run, tmp_path):
    fiches = [
        {
            "numero_fiche": f"RS{day}",
            "actif": "ACTIVE",
            "date_fin_enregistrement": f"{day}/01/2030",
        }
        for day in (11, 12)
    ]
    parameters = "--set", "report_day=2030-01-01", "--set", "horizon_days=10"
    folder = write_folder(tmp_path / "data", fiches=fiches)
    assert (
        run(
            "query",
            "expiring_certifications",
            folder,
            *parameters,
            "--output",
            tmp_path / "result",
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "result")).select(
            "numero_fiche", "days_left"
        ),
        [("RS11", 10)],
    )
    with pytest.raises(SystemExit, match="no parameter colour"):
        run("query", "expiring_certifications", folder, "--set", "colour=red")
