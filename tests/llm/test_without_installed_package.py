"""Text operators work where Python workers cannot import this package."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys, tempfile
sys.path.insert(0, sys.argv[1])  # for this process only, not for its workers
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config(
    "spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-")).getOrCreate()
import corpus_pipeline
from pyspark.sql import functions as F
from starforge.llm import hard_negatives, jobs, spelling
assert spark.range(1).select(F.udf(lambda: __import__("importlib.util").util.find_spec("starforge") is None, "boolean")()).first()[0]
folder = sys.argv[2]
docs = spark.read.parquet(folder + "/documents.parquet")
rows = spark.read.parquet(folder + "/embeddings.parquet")
for name in ["near_duplicate_documents", "benchmark_contamination", "language_model_scores", "deduplicated_passages",
             "source_mixture", "document_quality", "licence_labels", "page_verdicts", "personal_data", "packed_documents"]:
    print(name, getattr(jobs, name)(spark, folder).count())
print("variants", spelling.variant_forms(spelling.letter_runs(docs)).count())
print("negatives", hard_negatives.hard_negatives(rows, F.col("vec_id") % 100 == 0).count())
print("pipeline", corpus_pipeline.run(spark, folder).count())
print("done")
"""


def test_all_operators_run_from_another_folder(data_dir, tmp_path):
    repository = str(Path(__file__).resolve().parents[2])
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(":") if p and Path(p).resolve() != Path(repository)]
    run = subprocess.run(
        [sys.executable, "-c", SCRIPT, repository, f"{data_dir}/sf0.001"],
        cwd=tmp_path, env=os.environ | {"PYTHONPATH": ":".join(paths)}, capture_output=True, text=True, timeout=900,
    )
    assert run.stdout.endswith("done\n"), run.stdout + run.stderr[-3000:]
