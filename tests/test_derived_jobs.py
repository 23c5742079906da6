"""Derived jobs checked against brute-force computations over the same rows."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F
from rollwright.plans.assets import asset_depreciation, personal_details, segment_category_code
from rollwright.plans.land import fill_model_years, land_models, land_segments
from rollwright.plans.taxable import exemption_ledger, flag_exemption_counts, resolve_veteran_overlap
from rollwright.sources.legacy import scan_years
from rollwright.plans.base import accounts_of


def test_personal_details_sum_their_assets(spark, data_dir):
    root = f"{data_dir}/odd"
    attrs, steps = scan_years(spark, root, "asset_attribute"), scan_years(spark, root, "depreciation_step")
    assets = asset_depreciation(attrs, steps).collect()
    want = defaultdict(lambda: [0, 0])
    for a in assets:
        k = (a.year, a.property_key, a.segment_seq)
        want[k][0] += 1
        want[k][1] += a.total_value
    got = {(r.year, r.property_key, r.segment_seq): [r.asset_count, r.market_value]
           for r in personal_details(attrs, steps).collect()}
    assert got == dict(want)


def test_segment_category_first_keyword_wins(spark):
    # Made-up segment descriptions.
    df = spark.createDataFrame([("VEHICLE INVENTORY",), ("OFFICE ASSETS",), ("MISC",), (None,)], "c string")
    got = [r[0] for r in df.select(segment_category_code(F.col("c"))).collect()]
    assert got == ["303", "305", None, None]


def test_land_homesite_split(spark, data_dir):
    rows = land_segments(scan_years(spark, f"{data_dir}/odd", "appraisal_land"), land_models(scan_years(spark, f"{data_dir}/odd", "code_record"))).collect()
    assert rows
    for r in rows:
        if r.size is None:
            continue
        assert r.homesite_size in (0, r.size) and r.non_homesite_size in (0, r.size)
        assert r.homesite_size + r.non_homesite_size >= r.size


def test_veteran_overlap_keeps_only_top_ranked(spark, data_dir):
    ledger = exemption_ledger(accounts_of(spark, f"{data_dir}/odd"))
    resolved = resolve_veteran_overlap(ledger)
    assert resolved.count() == ledger.count()
    vets = resolved.filter(F.col("exemption_code").startswith("DV")).collect()
    for r in vets:
        if r.veteran_rank != 1:
            assert r.amount == 0
    flagged = flag_exemption_counts(resolved)
    per_code = flagged.groupBy("year", "property_key", "owner_key", "unit_code", "exemption_code").agg(
        F.sum(F.col("counts").cast("int")).alias("n"))
    assert per_code.filter(F.col("n") != 1).count() == 0


def test_valuation_links_records(spark, data_dir):
    from rollwright.plans.links import valuation_links
    from rollwright.plans.properties import valuations

    aa = accounts_of(spark, f"{data_dir}/odd")
    vals = valuations(aa).collect()
    links = valuation_links(aa).collect()
    kinds = {"cost-local": {"property", "cost"}, "bpp": {"property", "business"}}
    want = sorted((v.year, v.property_key, v.value_type, k) for v in vals for k in kinds.get(v.value_type, {"property"}))
    assert sorted((r.year, r.property_key, r.value_type, r.record) for r in links) == want
    market = {(v.year, v.property_key, v.value_type): v.market_value for v in vals}
    for r in links:
        expected = market[(r.year, r.property_key, r.value_type)] if r.record == "business" else None
        assert r.market_value == r.appraised_value == r.rendered_value == expected


def test_event_links_point_at_existing_appeals(spark, data_dir):
    from rollwright.plans.appeals import appeal_events, appeals
    from rollwright.plans.history import run_account_events
    from rollwright.plans.links import event_links
    from rollwright.plans.notes import run_note_events
    from rollwright.sources.legacy import read_legacy

    root = f"{data_dir}/odd"
    raw, arb = read_legacy(spark, root, "arb_protest"), scan_years(spark, root, "arb_protest")
    cases = {r.case_key: r.property_key for r in appeals(arb).collect()}
    events = [e for e in appeal_events(raw).collect() if e.case_key in cases]
    every = event_links(arb, run_note_events(spark, root), run_account_events(spark, root)).collect()
    assert len({r.event_id for r in every}) == len(every) and {r.from_kind for r in every} == {"appeal", "note", "account"}
    links = [r for r in every if r.from_kind == "appeal"]
    assert len(links) == len(events) and len({r.event_id for r in links}) == len(links)
    assert all(cases[r.from_id] == r.property_key for r in links)


def test_years_without_land_models_take_the_next_ones(spark):
    models = spark.createDataFrame([(2022, "AC", "A1"), (2024, "AC", "A2"), (2024, "AC", "A3"), (2021, "LOT", "L1")],
                                   "year int, model_type string, model_class string")
    got = {(r.year, r.model_class, r.source_year) for r in fill_model_years(models, range(2020, 2026)).collect()}
    assert got == {(2020, "A1", 2022), (2021, "A1", 2022), (2022, "A1", 2022), (2023, "A2", 2024), (2023, "A3", 2024),
                   (2024, "A2", 2024), (2024, "A3", 2024), (2020, "L1", 2021), (2021, "L1", 2021)}
