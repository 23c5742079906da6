"""A missing value fails the check for two caps, whatever the other value is."""

from rollwright.plans.audits import audit_source_values


def test_missing_limitation_fails_both_caps(spark):
    columns = ("year int, PropertyKey bigint, OwnerKey bigint, JurisdictionCd string, cID bigint, TotalAppraisedVal double, "
               "TotalMarketVal double, ProductivityLossVal double, LimitedAppraisedVal double, HomesiteCapLossVal double")
    accounts = spark.createDataFrame([(2024, 1, 1, "CAD", 1, 100.0, 100.0, 0.0, None, 0.0),
                                      (2024, 2, 1, "CAD", 1, 100.0, 100.0, 0.0, 0.0, 0.0),
                                      (2024, 3, 1, "CAD", 1, 60.0, 100.0, 0.0, 60.0, 10.0)], columns)
    states = spark.createDataFrame([(2024, k, "A1") for k in (1, 2, 3)], "year int, PropertyKey bigint, StateCd string")
    failed = {(r.property_key, r.check_name) for r in audit_source_values(accounts, states).collect()}
    assert failed == {(1, "net_identity"), (1, "both_caps"), (3, "both_caps")}
