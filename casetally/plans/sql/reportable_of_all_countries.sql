-- The daily summary without the states that reports leave out.
SELECT * FROM ${summary_of_all_countries}
WHERE state NOT IN (
    'American Samoa', 'Dadar Nagar Haveli', 'Diamond Princess', 'Grand Princess', 'Guam',
    'Northern Mariana Islands', 'Recovered', 'Unknown', 'Virgin Islands', 'Wuhan Evacuee'
)
