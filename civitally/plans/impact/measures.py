"""Citizen and environmental savings from applying online, estimated from application counts."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.functions.money import rounded_ratio


@dataclass(frozen=True)
class ImpactRates:
    """Savings per application, and conversion factors from paper and time to water, CO2 and trees."""

    male_expenses: float = 2500
    other_expenses: float = 4000
    visits: float = 2
    hours: float = 24
    sheets: float = 3
    km: float = 30
    kwh: float = 0.1
    litres_per_sheet: float = 30
    kg_co2_per_sheet: float = 0.005
    kg_co2_per_hour: float = 0.475
    sheets_per_tree: float = 8333

    def per_application(self) -> dict[str, Fraction]:
        """Return the exact rate of each measure that depends only on the application count. CO2 is in tonnes."""
        rates = {name: Fraction(str(value)) for name, value in vars(self).items()}
        kg_co2 = (
            rates["sheets"] * rates["kg_co2_per_sheet"]
            + rates["hours"] * rates["kg_co2_per_hour"]
        )
        return {
            "visits": rates["visits"],
            "hours_saved": rates["hours"],
            "paper_saved": rates["sheets"],
            "water_saved": rates["sheets"] * rates["litres_per_sheet"],
            "co2_saved": kg_co2 / 1000,
            "trees_saved": rates["sheets"] / rates["sheets_per_tree"],
            "km_saved": rates["km"],
            "kwh_saved": rates["kwh"],
        }


DEFAULT_RATES = ImpactRates()


def with_impact_measures(
    totals: DataFrame, rates: ImpactRates = DEFAULT_RATES, male_apps: str = "male_apps"
) -> DataFrame:
    """Add the nine unrounded impact measures to a DataFrame of any grain with an ``apps`` column.

    Integer rates produce integer measures. The higher ``other_expenses`` rate applies to every applicant not
    recorded as male, including those of unknown gender.
    """
    apps, male = F.col("apps"), F.col(male_apps)
    measures = {
        "out_of_pocket": male * rates.male_expenses
        + (apps - male) * rates.other_expenses
    }
    for name, rate in rates.per_application().items():
        measures[name] = (
            apps * rate.numerator
            if rate.denominator == 1
            else apps * rate.numerator / rate.denominator
        )
    return totals.withColumns(measures)


def rounded_measure(
    name: str, scale: int, rates: ImpactRates = DEFAULT_RATES
) -> Column:
    """Compute a measure exactly from ``apps`` and return it as a decimal rounded half up to ``scale`` places."""
    rate = rates.per_application()[name]
    rounded = rounded_ratio(
        F.col("apps").cast("decimal(20,0)") * rate.numerator,
        F.lit(rate.denominator),
        scale,
    )
    return rounded.cast(f"decimal(20,{scale})")
