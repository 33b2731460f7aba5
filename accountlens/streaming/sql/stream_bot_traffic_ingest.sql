SELECT DISTINCT * FROM bot_traffic
