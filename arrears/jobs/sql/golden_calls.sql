-- Canonical calls: exact copies dropped, reused ids flagged, borrower resolved, strict UTC.
WITH /*golden_calls*/
SELECT * FROM gcalls
