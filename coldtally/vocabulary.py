"""Business terms and labels used in the source data and reports."""

# Status of a logger on an order.
REGISTERED = "inserido"
PENDING = "pendente"
IN_TRANSIT = "em_transito"

# SLA statuses.
ON_TIME = "dentro"
LATE = "fora"

# Equipment types.
SYOS = "Syos"
SENSOR_WEB = "Sensor web"
OTHER_EQUIPMENT = "Outros"
ARES_TYPES = ["Ares", "Ares com sonda"]

# The filter value that matches all categories, and the chart label for empty values.
ALL_CATEGORIES = "Todos"
NO_CATEGORY = "Sem categoria"

#: Composite key that identifies one logger on one order.
PAIR_KEYS = ["order_key", "logger_key"]
