-- One labelled example per station and summer, from daily maximum temperatures.
-- Equal readings are counted first, so that even a station which reports all day long sends only
-- a short list to the task that assembles its year. Positions are joined to whole years.
WITH tallies AS (
  SELECT id, date, value / 10 AS temperature, count(*) AS copies
  FROM {measurements}
  WHERE element = :element
    AND qflag IS NULL
    AND value > double('-inf') AND value < double('inf')
    AND month(date) BETWEEN :first_month AND :last_month
    -- The range reaches the scan; the list then leaves out strays such as '2016_old'.
    AND shard BETWEEN :first_shard AND :last_shard
    AND array_contains(sequence(int(:first_shard), int(:last_shard))::array<string>, string(shard))
  GROUP BY ALL
),

gathered AS (
  SELECT id, year(date) AS year, sort_array(collect_list(struct(date, temperature, copies))) AS steps
  FROM tallies
  GROUP BY id, year(date)
),

summers AS (
  SELECT
    id,
    year,
    flatten(transform(steps, step -> array_repeat(step.date, int(step.copies)))) AS dates,
    flatten(transform(steps, step -> array_repeat(step.temperature, int(step.copies)))) AS degrees
  FROM gathered
),

register AS (
  SELECT
    id,
    min(struct(latitude, longitude)) AS position,
    abs(farm_fingerprint(id) % 100) AS bucket
  FROM {stations}
  WHERE abs(latitude) < double('inf') AND abs(longitude) < double('inf')
  GROUP BY id
)

SELECT
  id,
  year,
  dates[0] AS date,
  position.latitude,
  position.longitude,
  zip_with(
    dates,
    slice(array_prepend(dates, dates[0]), 1, size(dates)),
    (later, earlier) -> bigint(date_diff(later, earlier))
  ) AS duration,
  degrees AS temperature,
  if(
    year < :cutoff_year,
    'analysis,training',
    if(bucket < :validation_percent, 'validation', 'testing')
  ) AS mode
FROM summers JOIN register USING (id)
