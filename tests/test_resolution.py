import pytest
from spark_enrich.plans.resolution import resolve_companies, resolve_company_organizations

from brute_force import as_text, dig, loads_object, rows


def test_country_decides_between_shared_names_and_no_reviews_are_needed(spark):
    companies = spark.createDataFrame([("1", "Nordlys", "NOR"), ("1", "Nordlys", None), ("2", "Nordlys Energi AS", "NOR"), ("3", None, "NOR"), (None, "Unrelated", None)],
                                      "company_id string, title string, country_code string")
    organizations = spark.createDataFrame([("a", "NORDLYS", "SWE"), ("b", "nordlys", "NOR"), ("c", "Nordlys-Energi", None), ("d", None, None), (None, "Unrelated", None)],
                                          "uuid string, name string, country_code string")
    reviews = spark.createDataFrame([], "company_title string, org_name string, is_match boolean")
    got = {(r.company_id, r.title): r.org_uuid for r in resolve_companies(companies, organizations, reviews).collect()}
    assert got == {("1", "Nordlys"): "b", ("2", "Nordlys Energi AS"): "c", ("3", None): None, (None, "Unrelated"): None}


# Invented names that begin alike or not, and verdicts on other invented names.
NAMES = [f"{start} {middle} {end}" for start in ("Nordlys", "Nordly", "Fjord") for middle in ("Energi", "Energy", "Marine") for end in ("AS", "Group", "Tech", "Nord")]
REVIEWS = [("Havblik Foods", "Havblik Food", True), ("Solvik", "Solvik AB", True), ("Havblik Foods", "Solvik Foods", False), ("Solvik", "Bolvik", False)]
