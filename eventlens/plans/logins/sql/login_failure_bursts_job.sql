WITH logins AS ${valid_logins}
SELECT * FROM ${failure_bursts}
