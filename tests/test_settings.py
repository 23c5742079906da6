"""Stored settings keep their types, and a year read from them prunes the partitions of a landed table."""

import json
from dataclasses import asdict

from pyspark.sql import functions as F

from rollwright.config import DEFAULT
from rollwright.functions import patch_json
from rollwright.plans.landing import current_landing, ingest_legacy_snapshot
from rollwright.plans.notices import value_notices
from rollwright.plans.settings import current_settings, record_setting, setting, store_settings
from rollwright.sources.legacy import read_legacy, scan_years


def test_other_members_keep_value_and_type(spark):
    before = {"a": 1, "flag": True, "none": None, "text": "true", "nested": {"list": [1, 2.5, None, "x"]}}
    df = spark.createDataFrame([(json.dumps(before),), ("[1]",), ("no JSON",), (None,)], "doc string")

    def patched(key, value):
        return [r[0] and json.loads(r[0]) for r in df.select(patch_json("doc", key, value)).collect()]

    assert patched("a", F.lit("one")) == [before | {"a": "one"}, None, None, None]
    assert patched("flag", F.lit(None).cast("int"))[0] == before | {"flag": None}
    assert patched("absent", F.lit(5))[0] == before


def test_recorded_year_opens_only_its_partitions(spark, data_dir, tmp_path):
    folder = f"{tmp_path}/settings"
    store_settings(spark, folder)
    record_setting(spark, folder, "current_year", spark.range(1).select(F.lit(2023)))
    assert json.loads(current_settings(spark, folder).first().settings) == asdict(DEFAULT) | {"current_year": 2023}
    # Files of other years that cannot be read show that the job never opens them.
    ingest_legacy_snapshot(spark, f"{data_dir}/sf0.001", f"{tmp_path}/landing")
    root = current_landing(spark, f"{tmp_path}/landing")
    others = [p for p in (tmp_path / "landing").rglob("appraisal_account.parquet/tax_year=*/*.parquet")
              if p.parent.name not in ("tax_year=2022", "tax_year=2023")]
    assert others
    for file in others:
        file.write_bytes(b"no Parquet")
        (file.parent / f".{file.name}.crc").unlink(missing_ok=True)
    year = setting(spark, folder, "current_year", "int")
    owners = read_legacy(spark, f"{data_dir}/sf0.001", "owner_version")
    assert {r.year for r in value_notices(scan_years(spark, root, "appraisal_account"), owners, year).collect()} == {2023}
