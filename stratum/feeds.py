"""The six public-health feeds and the wide silver table, as table specs.

Daily feeds are keyed by ``(date, location_key)`` and stored partitioned by
``date``; the two dimensions are keyed by ``location_key`` alone and stored
unpartitioned.  Column names and their order follow the publisher's CSV
headers.
"""

from __future__ import annotations

from .spec import ColumnSpec, TableSpec

DATE = ColumnSpec("date", "date", nullable=False, default="1900-09-09")
LOCATION_KEY = ColumnSpec("location_key", "string", nullable=False, default="NA", max_length=10)

# Columns every parsed feed row carries: which delivered file it came from.
FILE_COLUMNS = ["file_id", "edition", "delivered_at"]

# Publisher measure names, in header order.
EPIDEMIOLOGY_MEASURES = [
    "new_confirmed", "new_deceased", "new_recovered", "new_tested",
    "cumulative_confirmed", "cumulative_deceased", "cumulative_recovered", "cumulative_tested",
]

HOSPITALIZATIONS_MEASURES = [
    "new_hospitalized_patients", "cumulative_hospitalized_patients", "current_hospitalized_patients",
    "new_intensive_care_patients", "cumulative_intensive_care_patients", "current_intensive_care_patients",
    "new_ventilator_patients", "cumulative_ventilator_patients", "current_ventilator_patients",
]

MOBILITY_MEASURES = [
    "mobility_retail_and_recreation", "mobility_grocery_and_pharmacy", "mobility_parks",
    "mobility_transit_stations", "mobility_workplaces", "mobility_residential",
]

VACCINATIONS_MEASURES = [
    "new_persons_vaccinated", "cumulative_persons_vaccinated",
    "new_persons_fully_vaccinated", "cumulative_persons_fully_vaccinated",
    "new_vaccine_doses_administered", "cumulative_vaccine_doses_administered",
    "new_persons_vaccinated_pfizer", "cumulative_persons_vaccinated_pfizer",
    "new_persons_fully_vaccinated_pfizer", "cumulative_persons_fully_vaccinated_pfizer",
    "new_vaccine_doses_administered_pfizer", "cumulative_vaccine_doses_administered_pfizer",
    "new_persons_vaccinated_moderna", "cumulative_persons_vaccinated_moderna",
    "new_persons_fully_vaccinated_moderna", "cumulative_persons_fully_vaccinated_moderna",
    "new_vaccine_doses_administered_moderna", "cumulative_vaccine_doses_administered_moderna",
    "new_persons_vaccinated_janssen", "cumulative_persons_vaccinated_janssen",
    "new_persons_fully_vaccinated_janssen", "cumulative_persons_fully_vaccinated_janssen",
    "new_vaccine_doses_administered_janssen", "cumulative_vaccine_doses_administered_janssen",
    "new_persons_vaccinated_sinovac", "total_persons_vaccinated_sinovac",
    "new_persons_fully_vaccinated_sinovac", "total_persons_fully_vaccinated_sinovac",
    "new_vaccine_doses_administered_sinovac", "total_vaccine_doses_administered_sinovac",
]

DEMOGRAPHICS_MEASURES = [
    "population", "population_male", "population_female", "population_rural", "population_urban",
    "population_largest_city", "population_clustered", "population_density", "human_development_index",
    "population_age_00_09", "population_age_10_19", "population_age_20_29", "population_age_30_39",
    "population_age_40_49", "population_age_50_59", "population_age_60_69", "population_age_70_79",
    "population_age_80_and_older",
]

HEALTH_MEASURES = [
    "life_expectancy", "smoking_prevalence", "diabetes_prevalence", "infant_mortality_rate",
    "adult_male_mortality_rate", "adult_female_mortality_rate", "pollution_mortality_rate",
    "comorbidity_mortality_rate", "hospital_beds_per_1000", "nurses_per_1000", "physicians_per_1000",
    "health_expenditure_usd", "out_of_pocket_health_expenditure_usd",
]


def _measures(names, type_name):
    return tuple(ColumnSpec(n, type_name) for n in names)


EPIDEMIOLOGY = TableSpec(
    "epidemiology", (DATE, LOCATION_KEY), _measures(EPIDEMIOLOGY_MEASURES, "bigint"),
    partition_by=("date",),
)
HOSPITALIZATIONS = TableSpec(
    "hospitalizations", (DATE, LOCATION_KEY), _measures(HOSPITALIZATIONS_MEASURES, "bigint"),
    partition_by=("date",),
)
MOBILITY = TableSpec(
    "mobility", (DATE, LOCATION_KEY), _measures(MOBILITY_MEASURES, "double"),
    partition_by=("date",),
)
# Later deliveries update only the six all-vaccine measures; the per-brand
# measures keep the value the key was inserted with.
VACCINATIONS = TableSpec(
    "vaccinations", (DATE, LOCATION_KEY), _measures(VACCINATIONS_MEASURES, "double"),
    partition_by=("date",),
    update=tuple(VACCINATIONS_MEASURES[:6]),
)
DEMOGRAPHICS = TableSpec(
    "demographics", (LOCATION_KEY,), _measures(DEMOGRAPHICS_MEASURES, "double"), daily=False,
)
# Later deliveries never update pollution_mortality_rate.
HEALTH = TableSpec(
    "health", (LOCATION_KEY,), _measures(HEALTH_MEASURES, "double"), daily=False,
    update=tuple(m for m in HEALTH_MEASURES if m != "pollution_mortality_rate"),
)

FEEDS: dict[str, TableSpec] = {
    s.name: s for s in (EPIDEMIOLOGY, HOSPITALIZATIONS, MOBILITY, VACCINATIONS, DEMOGRAPHICS, HEALTH)
}
DAILY_FEEDS = ["epidemiology", "hospitalizations", "mobility", "vaccinations"]
DIMENSION_FEEDS = ["demographics", "health"]

# The silver table: epidemiology is the spine and the other daily feeds attach in this order.
SILVER_ATTACHED = ["hospitalizations", "mobility", "vaccinations"]
SILVER_KEYS = ["location_key", "date"]
SILVER = TableSpec(
    "silver_aggregated",
    (LOCATION_KEY, DATE),
    EPIDEMIOLOGY.measures + HOSPITALIZATIONS.measures + MOBILITY.measures + VACCINATIONS.measures,
    partition_by=("location_key",),
)


def bronze_table_name(feed: str) -> str:
    return f"bronze_{feed}"
