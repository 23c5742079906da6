"""Jobs on an account table bucketed by property pick latest versions without shuffling it."""

import contextlib
import io
from collections import Counter

from rollwright.plans.properties import market_values, valuations
from rollwright.plans.taxable import exemption_ledger
from rollwright.sources.buckets import store_by_property
from rollwright.sources.legacy import scan_years


def plan_of(df):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_latest_versions_need_no_shuffle(spark, data_dir, tmp_path):
    accounts = scan_years(spark, f"{data_dir}/odd", "appraisal_account")
    ready = store_by_property(accounts, "accounts_by_property", f"{tmp_path}/accounts", 4)
    try:
        for job in (market_values, valuations, exemption_ledger):
            assert "Exchange" in plan_of(job(accounts)) and "Exchange" not in plan_of(job(ready)), job
            assert Counter(job(ready).collect()) == Counter(job(accounts).collect())
    finally:
        spark.sql("DROP TABLE accounts_by_property")
