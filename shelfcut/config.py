"""Model constants and options, gathered in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ModelConfig:
    # Season codes treated as basics: no post-markdown fade, no seasonality.
    basics: tuple[str, ...] = ("C", "T", "1", "6", "9")
    # Demand multiplier in any week a markdown stage starts.
    sign_lift: float = 1.10
    # Share of a markdown's lift that fades over the following three weeks.
    decline: float = 0.45
    # Exponent of the fade (kept at 0.3333, not one third).
    fade_exponent: float = 0.3333
    # Weeks after a stage start during which the fade applies.
    fade_weeks: int = 3
    # Weeks in a fiscal year; later weeks belong to the next year.
    weeks_per_year: int = 52
    # Fiscal year of the calendars' week numbers.
    fiscal_year: int = 2016
    # Out week used when a calendar has none.
    missing_week: int = 1000
    # Depths (points of discount) of the what-if scenarios.
    depths: tuple[int, ...] = (-15, -10, -5, 5, 10, 15)
    # Chain styles kept in the reports: a chain belongs to a style when its
    # upper-cased name starts with the prefix.  Divisions of label styles show
    # their description, the others only their code.
    org_styles: tuple[str, ...] = ("S", "K")
    labelled_division_styles: tuple[str, ...] = ("S",)
    # Work tiers: (tier, lowest md_count, highest md_count, items per batch).
    tiers: tuple[tuple[str, int, int, int], ...] = (
        ("a", -2147483648, 3, 500000),
        ("b", 4, 4, 100000),
        ("c", 5, 5, 50000),
    )
    # Highest number of markdowns the optimiser handles.
    max_markdowns: int = 5
    # Options that change published behaviour (all off by default).
    charge_every_change: bool = False
    report_final_net: bool = False
    floor_opening_stock: bool = False
    half_up_prices: bool = False
    # Target number of candidate ladders scored together in one NumPy pass.
    candidates_per_chunk: int = 400_000
    # Candidate ladders that one Spark task scores, about.
    candidates_per_task: int = 2_000_000
    # Work batches optimised together in one Spark job of the nightly run.
    batches_per_job: int = 64


DEFAULT_CONFIG = ModelConfig()
