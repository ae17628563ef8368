"""Compare batched syncs with individual syncs. The exports are synthetic, and one is intentionally malformed."""

import pytest

from certifeed.plans import xml_trials
from certifeed.sinks.store import Store
from certifeed.sources.large_xml import scan_xml_files
from tests.support.compare import started_jobs
from tests.support.folders import xml_document, fiche_xml, landed_file, write_folder


def test_spark_job_count_does_not_scale_with_folder_count(spark, tmp_path):
    job_counts = []
    for num_folders in (2, 20):
        files = [
            landed_file(
                index,
                f"{index}/a.xml",
                xml_document(fiche_xml(f"RS{index}", partners=2)),
            )
            for index in range(num_folders)
        ]
        data_dir = write_folder(tmp_path / str(num_folders), landed_files=files)
        output_dir = str(tmp_path / f"runs{num_folders}")
        with started_jobs(spark) as jobs:
            xml_trials.sync_from_xml_files(spark, data_dir, output_dir)
        job_counts.append(len(jobs))
        assert Store(spark, output_dir).table("run_sync_status").count() == num_folders
    assert 0 < job_counts[1] <= job_counts[0] + 3
