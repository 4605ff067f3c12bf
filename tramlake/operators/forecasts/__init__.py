"""Models trained on historical service data: trip forecasting and stop clustering."""
