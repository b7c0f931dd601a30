"""Labels, thresholds and other constants shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Day processed when a daily job is run without an explicit day.
DEFAULT_DAY = "2024-11-01"

# Error codes sent by the app and the labels silver stores for them. Any other
# code is stored as NULL.
ERROR_LABELS = {
    "0": "Oper. com Sucesso",
    "INCORRECT_PASS": "Senha incorreta",
    "USER_NOT_FOUND": "Usuário não encontrado",
}
SUCCESS_LABEL = ERROR_LABELS["0"]
WRONG_PASSWORD_LABEL = ERROR_LABELS["INCORRECT_PASS"]
UNKNOWN_USER_LABEL = ERROR_LABELS["USER_NOT_FOUND"]

# api and endpoint values that silver renames; other values pass through.
API_LABELS = {"login-authentication": "Login"}
ENDPOINT_LABELS = {"v1/login": "Login com senha"}

# Carriers the app reports.
NETWORKS = ("VIVO", "TIM", "CLARO", "OI")


@dataclass(frozen=True)
class RiskThresholds:
    """A user-day is flagged when any count is strictly above its threshold."""

    attempts: int = 50
    transaction_devices: int = 4
    passwords: int = 4
    locations: int = 100


DEFAULT_THRESHOLDS = RiskThresholds()

# Rule names, in the order reports list them.
RULE_NAMES = ("attempts", "transaction_devices", "passwords", "locations")
