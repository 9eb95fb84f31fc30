SELECT *, ts::DATE AS event_date FROM ${valid_requests}
