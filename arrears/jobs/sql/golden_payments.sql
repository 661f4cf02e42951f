-- One canonical row per payment id (scripted rules).
WITH /*golden_payments*/
SELECT * FROM gp
