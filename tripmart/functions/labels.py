"""Code-to-label tables for the four coded trip attributes.

The labels, spellings included, are the values the trip dashboard shows and
the star's checks and filters match against; they must stay exactly as
written here.
"""

from __future__ import annotations

# Payment type, rate code, meter vendor and service labels, with the label
# used for any code not listed (a NULL fallback keeps the label NULL).
LABELS = {
    "payment": {
        "codes": {
            1: "CREDIT CARD",
            2: "CASH",
            3: "NO CHARGE",
            4: "DISPUTE",
            5: "UNKNOWN",
            6: "VOIDED TRIP",
        },
        "fallback": "N/D",
    },
    "ratecode": {
        "codes": {
            1: "STANDARD RATE",
            2: "JFK",
            3: "NEWARK",
            4: "NASSAU OR WESTCHESTER",
            5: "NEGORIATED FARE",
            6: "GROUP RIDE",
        },
        "fallback": "UNKNOW",
    },
    "vendor": {
        "codes": {
            1: "CREATIVE MOBILE TECHNOLOGIES, LLC",
            2: "VERIFONE INC",
        },
        "fallback": "UNKNOW",
    },
    "service": {
        "codes": {
            1: "YELLOW",
            2: "GREEN",
        },
        "fallback": None,
    },
}

# Service ids of the two trip feeds.
YELLOW_SERVICE_ID = 1
GREEN_SERVICE_ID = 2

# Service labels the silver checks accept.
ACCEPTED_SERVICE_LABELS = ("GREEN", "YELLOW")
