"""Panel column names and forecast settings."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class PanelSpec:
    """Column names of a long-format daily panel: one row per date, entity and category.

    An entity's categories are summed into one daily series, unless ``per_category`` is set.
    """

    date: str
    entity: str
    category: str
    value: str
    max_name_length: int = 50
    per_category: bool = False

    @property
    def key(self) -> list[str]:
        return [self.date, self.entity, self.category]

    @property
    def columns(self) -> list[str]:
        return [*self.key, self.value]

    @property
    def schema(self) -> str:
        return f"`{self.date}` date, `{self.entity}` string, `{self.category}` string, `{self.value}` double"

    @property
    def series_key(self) -> list[str]:
        return [self.entity, self.category] if self.per_category else [self.entity]

    @property
    def series_schema(self) -> str:
        return ", ".join(f"`{name}` string" for name in self.series_key)

    def by_category(self) -> "PanelSpec":
        """Return a copy of this spec with one series per entity and category."""
        return replace(self, per_category=True)


@dataclass(frozen=True)
class ForecastConfig:
    """Settings for the model features, the train/test split and the minimum history length."""

    lags: tuple[int, ...] = (1, 7, 30)
    window: int = 7
    train_fraction: float = 0.8
    min_feature_rows: int = 60

    def __post_init__(self) -> None:
        if not self.lags or min(self.lags) < 1 or len(set(self.lags)) < len(self.lags):
            raise ValueError(
                f"lags must be distinct positive numbers of days, not {self.lags}"
            )
        if self.window < 2:
            raise ValueError("window must cover at least two days to have a deviation")
        if not 0 < self.train_fraction < 1:
            raise ValueError("train_fraction must lie strictly between 0 and 1")

    @property
    def warm_up(self) -> int:
        """Number of days at the start of a series with incomplete features."""
        return max(*self.lags, self.window)

    @property
    def min_days(self) -> int:
        return self.warm_up + self.min_feature_rows

    @property
    def history_features(self) -> list[str]:
        lags = [f"lag_{lag}" for lag in self.lags]
        return [*lags, f"roll_mean_{self.window}", f"roll_std_{self.window}"]

    @property
    def features(self) -> list[str]:
        return [*self.history_features, "day_of_week", "month_no"]


EMISSIONS = PanelSpec(
    date="obs_date", entity="country", category="sector", value="mtco2_per_day"
)
DEFAULT_CONFIG = ForecastConfig()
