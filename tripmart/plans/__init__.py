"""The data products. Each module holds DataFrame functions and jobs over a data folder.

* ``staging``     - cleaned, typed, deduplicated trips (green, yellow, FHV)
* ``facts``       - zone dimension, taxi facts, FHV facts
* ``revenue``     - monthly, quarterly and daily revenue and trip-count reports
* ``percentiles`` - fare percentiles and travel times (approximate and exact)
* ``explore``     - ad-hoc analyses: distance bands, longest trips, top zones, tips, base codes
* ``quality``     - data tests, their status report, and the load audit
* ``loading``     - insert-only monthly loads, the backfill, landed-file readers
* ``layout``      - day-partitioned and clustered tables, the refreshed daily summary
* ``products``    - product catalogue feeds (JSON)
* ``monitoring``  - timeliness of delivered files, trips per FHV base
* ``demand``      - hourly profile, tip share, high-volume operators
* ``union``       - green and yellow trips aligned on their shared columns
* ``build``       - the nightly model build with its data tests
"""
