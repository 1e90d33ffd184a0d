('EUR/USD', 'GBP/USD', 'AUD/USD', 'USD/JPY', 'USD/INR')
