"""Operators: DataFrame in, DataFrame out.

* ``logs``      - parse, classify, stamp and route collector messages
* ``activity``  - first launches and active-device counts
* ``changes``   - change-feed routing, flattening and typed order tables
* ``revenue``   - order value by day and hour
* ``alerts``    - sliding windows, device profiles and coupon-abuse alerts
* ``rings``     - account and device rings (connected components)
* ``sales``     - order/line/user joins and the wide sale table
* ``search``    - keyword match, BM25 ranking, paging and facets
* ``reports``   - dashboard summaries and batch answers to report calls
* ``keyed``     - per-key winners, global ranks and exact order statistics
"""
