"""Configuration for feature generation."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs.

    Attributes:
        seasons: The seasons to process; ``None`` means all.
        cutoff_day: The first day of the tournament. Features use only earlier games and rankings.
        free_throw_weight: The fraction of a possession counted for each free-throw attempt.
        recent_games: The number of games in a team's recent-form window.
        ranking_system: The ranking system used for the rank feature and to select the top teams.
        top_teams: The number of highest-ranked teams that count as top opponents.
        correlation_threshold: Features that correlate more strongly than this are redundant.
    """

    seasons: tuple[int, ...] | None = None
    cutoff_day: int = 134
    free_throw_weight: float = 0.4
    recent_games: int = 10
    ranking_system: str = "SEL"
    top_teams: int = 100
    correlation_threshold: float = 0.9

    def __post_init__(self) -> None:
        if self.recent_games < 1 or self.top_teams < 1:
            raise ValueError("recent_games and top_teams must be at least 1")
        if not 0 <= self.correlation_threshold <= 1:
            raise ValueError("correlation_threshold must lie between 0 and 1")


DEFAULT_SETTINGS = Settings()
