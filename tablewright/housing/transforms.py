"""Transforms fitted on stored listings and persisted so that new rows are processed identically."""

from dataclasses import asdict, dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.housing.rules import log_price
from tablewright.operators.encoding import Dictionary, index_strings
from tablewright.operators.outliers import SigmaBounds, fit_bounds
from tablewright.operators.scaling import ValueRange, fit_ranges
from tablewright.sources.outputs import PendingSnapshot, Snapshot


@dataclass(frozen=True)
class ListingTransforms:
    """Fitted days-on-market range, log price outlier bounds and school district index."""

    INPUTS: ClassVar = ("daysonmarket", "salescloseprice", "schooldistrictnumber")

    days: ValueRange
    prices: SigmaBounds
    districts: Dictionary

    @classmethod
    def fit(cls, listings: DataFrame) -> "ListingTransforms":
        return cls(
            fit_ranges(listings, ["daysonmarket"])["daysonmarket"],
            fit_bounds(listings, log_price()),
            index_strings(listings, "schooldistrictnumber", "school_index"),
        )

    def apply(self, listings: DataFrame) -> DataFrame:
        """Add scaled days on market, a price-in-range flag and the school district index.

        Days outside the fitted range scale to values outside ``[0, 1]``. Null and unseen districts
        share the first unused index, and ``unseen_district`` distinguishes them.
        """
        transformed = listings.withColumns(
            {
                "scaled_daysonmarket": self.days.scale("daysonmarket"),
                "price_in_range": self.prices.contain(log_price()),
            }
        )
        is_unknown = F.col("school_index") == self.districts.size
        return self.districts.encode(transformed, unknown="keep").withColumn(
            "unseen_district", is_unknown & F.col("schooldistrictnumber").isNotNull()
        )

    def save(self, snapshot: PendingSnapshot) -> None:
        snapshot.write("school_districts", self.districts.table)
        snapshot.note(
            days_range=self.days._asdict(),
            log_price_bounds=asdict(self.prices),
            n_districts=self.districts.size,
        )

    @staticmethod
    def is_saved(snapshot: Snapshot) -> bool:
        return "n_districts" in snapshot.notes

    @classmethod
    def load(cls, snapshot: Snapshot) -> "ListingTransforms":
        metadata = snapshot.notes
        districts = snapshot.read("school_districts")
        return cls(
            ValueRange(**metadata["days_range"]),
            SigmaBounds(**metadata["log_price_bounds"]),
            Dictionary(
                districts,
                "schooldistrictnumber",
                "school_index",
                metadata["n_districts"],
            ),
        )
