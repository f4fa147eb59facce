"""Job configuration: renaming and tagging rules, output routing and count file layouts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DataType, IntegerType, StringType

EAST = "E"
WEST = "W"
FIRST_CONFERENCE_SEASON = 1970

Aliases = Mapping[str, str] | DataFrame
Rosters = Mapping[str, Sequence[str]] | DataFrame


@dataclass(frozen=True)
class Rules:
    """Cleaning rules for a results table. The defaults match the finals schema.

    Attributes:
        aliases: Old name to new name, as a mapping or as a table ``(old_name, new_name)``.
        rosters: Tag to member names in lookup order, or a table
            ``(team, conference, priority)`` in which the lowest priority value takes precedence.
        cutoff: Rows whose period is earlier than this are kept but never tagged.
        entity: The column that is renamed, tagged and counted.
        other_names: Additional name columns that only have aliases applied.
        period: The column compared with the cutoff.
        tag: The name of the tag column added by cleaning.
        measure: The name of the output count column.
    """

    aliases: Aliases = field(default_factory=dict)
    rosters: Rosters = field(default_factory=dict)
    cutoff: int | date = FIRST_CONFERENCE_SEASON
    entity: str = "champion"
    other_names: tuple[str, ...] = ("runner_up",)
    period: str = "season"
    tag: str = "conference"
    measure: str = "titles"

    @property
    def names(self) -> list[str]:
        """All columns that aliases are applied to."""
        return [self.entity, *self.other_names]

    @property
    def eligible(self) -> Column:
        """Whether a row is at or after the cutoff and can be tagged; null if its period is null."""
        return col(self.period) >= lit(self.cutoff)

    @property
    def era(self) -> Column:
        """The period reduced to what cleaning needs: the cutoff for eligible rows, else null."""
        return when(self.eligible, lit(self.cutoff)).alias(self.period)

    def entity_only(self) -> "Rules":
        """Return a copy of these rules that applies aliases only to the entity column."""
        return replace(self, other_names=())


@dataclass(frozen=True)
class Routes:
    """Maps each tag to an output. Unknown and null tags go to ``default``."""

    column: str
    by_tag: Mapping[str, int | str]
    default: int | str

    @property
    def data_type(self) -> DataType:
        return IntegerType() if isinstance(self.default, int) else StringType()

    def of(self, tag: Column) -> Column:
        """Return the route for a tag. The result is never null."""
        matches = [
            when(tag == known_tag, route) for known_tag, route in self.by_tag.items()
        ]
        return coalesce(*matches, lit(self.default))


@dataclass(frozen=True)
class CountLayout:
    """Text format for counts, with one output per route. Each record consists of a key, separator,
    count and terminator."""

    routes: Routes
    separator: str
    terminator: str


# Routes, separators and record terminators for the two established output formats.
BUCKETS = Routes("bucket", {EAST: 0, WEST: 1}, default=2)
AREAS = Routes("area", {EAST: "areaEast", WEST: "areaWest"}, default="noArea")
NUMBERED = CountLayout(BUCKETS, separator="\t", terminator="\n")
NAMED = CountLayout(AREAS, separator="  ", terminator="\n ")
