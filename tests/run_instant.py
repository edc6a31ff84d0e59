"""The run instant that the warehouse tests share."""

import datetime as dt

AS_OF = dt.datetime(2026, 1, 1)
