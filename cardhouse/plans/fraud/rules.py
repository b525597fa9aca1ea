"""Configuration for the fraud detection rules."""

from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class FraudLabels:
    """The `event_type` labels stored in the report, in order of rule precedence."""

    blocked_passport: str = "Заблокированный паспорт"
    expired_passport: str = "Просроченный паспорт"
    ended_contract: str = "Недействующий договор"
    several_cities: str = "Совершение операций в разных городах за короткое время"
    amount_probing: str = "Попытка подбора суммы"


@dataclass(frozen=True)
class FraudRules:
    """Thresholds and time windows for the multi-city and amount-probing rules."""

    city_window: timedelta = timedelta(hours=1)
    min_cities: int = 2
    probe_window: timedelta = timedelta(minutes=20)
    probe_rejects: int = 3
    labels: FraudLabels = FraudLabels()

    def __post_init__(self):
        if self.min_cities < 2 or self.probe_rejects < 1:
            raise ValueError("the rules need at least two cities and one reject")
        if min(self.city_window, self.probe_window) <= timedelta(
            0
        ) or self.reach > timedelta(days=1):
            raise ValueError("a rule's window must be positive and at most a day")

    @property
    def reach(self) -> timedelta:
        """The maximum interval over which one transaction can affect whether another is flagged."""
        return max(self.city_window, self.probe_window)


DEFAULT_RULES = FraudRules()
