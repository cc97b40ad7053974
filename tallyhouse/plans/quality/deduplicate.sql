SELECT *, count(*) AS appearance_count FROM subscriber_updates GROUP BY ALL
