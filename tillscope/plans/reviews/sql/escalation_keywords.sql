SELECT unnest([
    'refund', 'scam', 'fraud', 'broken', 'terrible', 'worst', 'never again', 'complaint', 'angry',
    'disappointed', 'late', 'damaged', 'cancel', 'lawsuit', 'bad service', 'poor quality',
    'not working'
]) AS keyword
