SELECT * FROM ${delay_notifications}
