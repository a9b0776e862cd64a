"""End-to-end jobs: written reports equal the queries they report, and resumable jobs resume."""

import glob
import json
import os
import shutil

from revlens.operators import audit, reviews
from revlens.plans import jobs, loading
from revlens.sources import tables
from tests.conftest import assert_same_rows, data_root

ROOT = "sf0.01"


def _json_lines(path):
    files = sorted(glob.glob(os.path.join(path, "part-*")))
    return [json.loads(line) for f in files for line in open(f, encoding="utf-8") if line.strip()]


def test_reviewer_summary_report(spark, tmp_path):
    revs = tables.reviews(spark, os.path.join(data_root(), ROOT))
    out = str(tmp_path / "summary")
    got = loading.reviewer_summary_job(revs, out)
    assert_same_rows(got.collect(), reviews.reviewer_summary(revs).collect())
    (report,) = _json_lines(out)
    assert set(report) == set(reviews.PROFILE_MEASURES)
    assert all(set(v) == {"count", "mean", "std", "min", "25%", "50%", "75%", "max"} for v in report.values())


def test_quality_audit_report(spark, tmp_path):
    root = os.path.join(data_root(), ROOT)
    revs, prods = tables.reviews(spark, root), tables.products(spark, root)
    out = str(tmp_path / "audit")
    got = jobs.quality_audit_job(revs, prods, out)
    assert_same_rows(got.collect(), audit.quality_audit(revs, prods).collect())
    (report,) = _json_lines(out)
    q5 = list(report["q5"].items())
    assert q5 == sorted(q5, key=lambda kv: (-kv[1], kv[0]))
    assert report["q6"] in (0, 1) and report["q7"] in (0, 1)


def test_csv_summary_sets_bad_lines_aside(spark, tmp_path):
    lines = tables.review_csv_lines(spark, os.path.join(data_root(), ROOT))
    out = str(tmp_path / "csv")
    summary = loading.csv_reviewer_summary_job(lines, out)
    assert summary.count() == 40
    rejects = spark.read.parquet(f"{out}/load/rejects").count()
    accepted = spark.read.parquet(f"{out}/load/reviews").count()
    assert rejects + accepted == lines.where("line_number != 1").count()


def test_feature_tasks_resume_after_a_stop(spark, tmp_path):
    root = os.path.join(data_root(), ROOT)
    args = (tables.products(spark, root), tables.reviews(spark, root), tables.rating_examples(spark, root))
    out = str(tmp_path / "tasks")
    first = jobs.feature_tasks_job(*args, out).orderBy("task").collect()
    assert [r.status for r in first] == ["computed"] * 9
    # simulate a stop after task 4: the markers of later tasks were never written
    for task in range(5, 9):
        shutil.rmtree(os.path.join(out, "_saved", f"task_{task}"))
    second = jobs.feature_tasks_job(*args, out).orderBy("task").collect()
    assert [r.status for r in second] == ["saved earlier"] * 5 + ["computed"] * 4
    assert [r.rows for r in second] == [r.rows for r in first]
