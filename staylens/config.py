"""Report parameters.

Every constant the report depends on is a field of :class:`ReportParams`, so a
run is fully described by its parameters and never reads the wall clock.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class ReportParams:
    """Parameters of one report run.

    ``start`` is the first day of the report window and ``as_of`` the report
    date; the window is ``[start, as_of]`` with both ends included.
    """

    start: _dt.date = _dt.date(2018, 7, 1)
    as_of: _dt.date = _dt.date(2018, 9, 30)

    # hotels.status of a live hotel
    live_status: int = 2
    # agreements.agreement_type values of "smart" contracts
    smart_agreement_types: tuple[int, ...] = (5, 6, 7)
    # live hotels that the report never counts as smart
    excluded_smart_hotels: tuple[int, ...] = (70, 5671, 9127)
    # hotels.category of flagship hotels; OTH hotels are flagship hotels whose
    # name contains this text in any letter case
    flagship_category: int = 5
    oth_name_fragment: str = "townhouse"
    # taggings.tag_name that marks frontier hotels (compared exactly)
    frontier_tag: str = "frontier_communication"
    # property_sheet.flag text that clears a hotel for the programme
    sheet_cleared_flag: str = "0"

    # bookings.status values whose revenue counts (confirmed, checked out)
    counted_booking_statuses: tuple[int, ...] = (1, 2)
    # bookings.source channels whose revenue is attributed to a subscription
    attributed_sources: tuple[int, ...] = (17, 21, 12, 23)
    # bookings.status of a cancelled booking
    cancelled_status: int = 3
    # subscriptions.status that counts as active (compared exactly)
    active_status: str = "active"
    # local time of booking = created_at (UTC) + this many minutes
    local_offset_minutes: int = 330

    # the offer's current_revenue covers this many days
    baseline_days: int = 7
    # percent_delivered thresholds of the delivery labels
    delivered_low: float = 85.0
    delivered_high: float = 100.0
    # display unit of take amounts (one lakh)
    display_unit: float = 100000.0
    display_digits: int = 2
    # offered rates and subscription percentages are matched after rounding
    # to this many decimal places
    rate_scale: int = 12

    def with_as_of(self, as_of: _dt.date) -> "ReportParams":
        return replace(self, as_of=as_of)


DEFAULT_PARAMS = ReportParams()

# Labels of the delivery analysis, spelled as the report prints them.
OVERDELIVERED = "overdelivered"
NEARLY_DELIVERED = "atleast 85% delivered"
UNDER_DELIVERED = "under delivered"
TOTAL_LABEL = "Total"

# Hotel segments in order of precedence, and the fallback category.
FRONTIER = "Frontier"
SMART = "Smart"
OTH = "OTH"
FLAGSHIP = "Flagship"
MARKETPLACE = "Marketplace"
SEGMENT_PRECEDENCE = (FRONTIER, SMART, OTH, FLAGSHIP)
