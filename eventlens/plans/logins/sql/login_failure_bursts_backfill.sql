WITH logins AS ${stored_logins}
SELECT * FROM ${failure_bursts}
