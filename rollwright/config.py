"""Run parameters, frozen once per conversion run."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RunConfig:
    """Parameters that the legacy scripts kept in session variables.

    ``first_year``..``last_year`` is the conversion window; ``current_year`` is
    the open appraisal year; ``homestead_unit`` is the jurisdiction whose
    partial homesteads are grouped; ``author`` stamps provenance columns.
    """

    first_year: int = 2020
    last_year: int = 2025
    current_year: int = 2025
    homestead_unit: str = "01B"
    author: str = "rollwright"

    def years(self) -> list[int]:
        return list(range(self.first_year, self.last_year + 1))


DEFAULT = RunConfig()
